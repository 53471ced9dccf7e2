-- Stored snapshots plus this run's full ranked board under the next poll id.
WITH board AS (
    SELECT u.handle,
           CAST(COALESCE(SUM(r.score), 0) AS DECIMAL(28, 4)) AS total_score
    FROM users u
    LEFT JOIN problem_results r USING (handle)
    GROUP BY u.handle
), next_poll AS (SELECT COALESCE(MAX(poll_id), 0) + 1 AS p FROM leaderboard_snapshots)
SELECT poll_id, handle, taken_at, rank, total_score FROM leaderboard_snapshots
WHERE poll_id <> (SELECT p FROM next_poll)
UNION ALL
SELECT (SELECT p FROM next_poll), handle, TIMESTAMPTZ '2026-11-19 00:00:00+00',
       CAST(row_number() OVER (ORDER BY total_score DESC, handle) AS INTEGER), total_score
FROM board
