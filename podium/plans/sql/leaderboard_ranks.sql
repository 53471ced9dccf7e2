-- Distinct global rank by total descending, ties by handle.
WITH board AS (
    SELECT u.handle,
           CAST(COALESCE(SUM(r.score), 0) AS DECIMAL(28, 4)) AS total_score,
           CAST(COUNT(*) FILTER (WHERE r.solved) AS BIGINT) AS problems_solved
    FROM users u
    LEFT JOIN problem_results r USING (handle)
    GROUP BY u.handle
)
SELECT handle,
       CAST(row_number() OVER (ORDER BY total_score DESC, handle) AS INTEGER) AS rank,
       total_score, problems_solved
FROM board
