-- The board after stored accepts are ranked and solved results rescored.
WITH firsts AS (
    SELECT contest_id, problem_index, handle, id, creation_time_seconds
    FROM submissions
    QUALIFY row_number() OVER (PARTITION BY handle, contest_id, problem_index
                               ORDER BY creation_time_seconds, id) = 1
), ranks AS (
    SELECT contest_id, problem_index, handle,
           row_number() OVER (PARTITION BY contest_id, problem_index
                              ORDER BY creation_time_seconds, id) AS rnk
    FROM firsts
), rescored AS (
    SELECT r.handle, r.solved,
           CASE WHEN r.solved AND k.rnk IS NOT NULL THEN CAST(100.0::DOUBLE
                     * COALESCE(r.problem_rating::DOUBLE / 1000.0::DOUBLE, 1.0::DOUBLE)
                     * CASE WHEN k.rnk BETWEEN 1 AND 3 THEN 1.5::DOUBLE ELSE 1.0::DOUBLE END
                     * GREATEST(0.6::DOUBLE, 1.0::DOUBLE - 0.1::DOUBLE * COALESCE(r.wrong_submissions, 0))
                     AS DECIMAL(18, 4))
                ELSE r.score END AS score
    FROM problem_results r
    LEFT JOIN ranks k USING (handle, contest_id, problem_index)
), board AS (
    SELECT u.handle, u.display_name,
           CAST(COALESCE(SUM(r.score), 0) AS DECIMAL(28, 4)) AS total_score,
           CAST(COUNT(*) FILTER (WHERE r.solved) AS BIGINT) AS problems_solved
    FROM users u
    LEFT JOIN rescored r USING (handle)
    GROUP BY u.handle, u.display_name
)
SELECT handle, display_name,
       CAST(row_number() OVER (ORDER BY total_score DESC, handle) AS INTEGER) AS rank,
       total_score, problems_solved
FROM board
