-- Rank and total of every user present in both of the two latest snapshot polls.
WITH polls AS (
    SELECT DISTINCT poll_id FROM leaderboard_snapshots ORDER BY poll_id DESC LIMIT 2
), ab AS (
    SELECT MIN(poll_id) AS a, MAX(poll_id) AS b FROM polls
)
SELECT x.handle, x.rank AS rank_a, y.rank AS rank_b, CAST(x.rank - y.rank AS INTEGER) AS moved,
       x.total_score AS total_a, y.total_score AS total_b
FROM ab
JOIN leaderboard_snapshots x ON x.poll_id = ab.a
JOIN leaderboard_snapshots y ON y.poll_id = ab.b AND y.handle = x.handle
WHERE ab.a < ab.b
