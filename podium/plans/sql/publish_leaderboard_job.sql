-- The ranked board with display names, as appended to the snapshot history.
WITH board AS (
    SELECT u.handle, u.display_name,
           CAST(COALESCE(SUM(r.score), 0) AS DECIMAL(28, 4)) AS total_score,
           CAST(COUNT(*) FILTER (WHERE r.solved) AS BIGINT) AS problems_solved
    FROM users u
    LEFT JOIN problem_results r USING (handle)
    GROUP BY u.handle, u.display_name
)
SELECT handle, display_name,
       CAST(row_number() OVER (ORDER BY total_score DESC, handle) AS INTEGER) AS rank,
       total_score, problems_solved
FROM board
