-- Stretches of successive polls in which a handle kept its rank and total.
WITH polls AS (
    SELECT poll_id, row_number() OVER (ORDER BY poll_id) AS position
    FROM (SELECT DISTINCT poll_id FROM leaderboard_snapshots)
), compared AS (
    SELECT
        s.*,
        position - 1 IS NOT DISTINCT FROM lag(position) OVER by_poll
            AND rank = lag(rank) OVER by_poll
            AND total_score = lag(total_score) OVER by_poll AS is_same
    FROM leaderboard_snapshots s JOIN polls USING (poll_id)
    WINDOW by_poll AS (PARTITION BY handle ORDER BY position)
), stretches AS (
    SELECT *, count(*) FILTER (WHERE NOT coalesce(is_same, false)) OVER (PARTITION BY handle ORDER BY poll_id) AS stretch
    FROM compared
)
SELECT
    handle,
    min(poll_id) AS first_poll_id,
    max(poll_id) AS last_poll_id,
    count(*) AS n_polls,
    arg_min(taken_at, poll_id) AS first_taken_at,
    any_value(rank) AS rank,
    any_value(total_score) AS total_score
FROM stretches
GROUP BY handle, stretch
