-- Who reached each number of solves, when and in which place.
WITH solves AS (
    SELECT handle, creation_time_seconds, id
    FROM submissions
    QUALIFY row_number() OVER (PARTITION BY handle, contest_id, problem_index ORDER BY creation_time_seconds, id) = 1
), counted AS (
    SELECT *, row_number() OVER (PARTITION BY handle ORDER BY creation_time_seconds, id) AS n_solves
    FROM solves
)
SELECT
    handle,
    CAST(n_solves AS INTEGER) AS n_solves,
    id AS submission_id,
    to_timestamp(creation_time_seconds) AS reached_at,
    CAST(row_number() OVER (PARTITION BY n_solves ORDER BY creation_time_seconds, id) AS INTEGER) AS place
FROM counted
