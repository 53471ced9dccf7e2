-- Each stored user's snapshots with the change since their previous snapshot.
SELECT s.poll_id, s.handle, u.display_name, s.taken_at, s.rank, s.total_score,
       CAST(LAG(s.rank) OVER w - s.rank AS INTEGER) AS rank_change,
       CAST(s.total_score - LAG(s.total_score) OVER w AS DECIMAL(29, 4)) AS score_change
FROM leaderboard_snapshots s
JOIN users u USING (handle)
WINDOW w AS (PARTITION BY s.handle ORDER BY s.taken_at, s.poll_id)
