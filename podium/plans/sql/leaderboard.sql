-- Total score (solved or not) and solved count per stored user; users without results get 0 and 0.
SELECT u.handle, u.display_name,
       CAST(COALESCE(SUM(r.score), 0) AS DECIMAL(28, 4)) AS total_score,
       CAST(COUNT(*) FILTER (WHERE r.solved) AS BIGINT) AS problems_solved
FROM users u
LEFT JOIN problem_results r USING (handle)
GROUP BY u.handle, u.display_name
