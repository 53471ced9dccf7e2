-- First accept per (handle, contest, problem), numbered per problem by (time, id).
WITH firsts AS (
    SELECT contest_id, problem_index, handle, id AS submission_id, creation_time_seconds
    FROM submissions
    QUALIFY row_number() OVER (PARTITION BY handle, contest_id, problem_index
                               ORDER BY creation_time_seconds, id) = 1
)
SELECT contest_id, problem_index, handle, submission_id, creation_time_seconds,
       CAST(row_number() OVER (PARTITION BY contest_id, problem_index
                               ORDER BY creation_time_seconds, submission_id) AS INTEGER) AS solve_rank
FROM firsts
