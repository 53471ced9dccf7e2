-- Old score, policy score and their difference for every stored result.
WITH scored AS (
    SELECT handle, contest_id, problem_index, score AS old_score,
           CASE WHEN solved THEN CAST(100.0::DOUBLE
                     * COALESCE(problem_rating::DOUBLE / 1000.0::DOUBLE, 1.0::DOUBLE)
                     * CASE WHEN solve_order BETWEEN 1 AND 3 THEN 1.5::DOUBLE ELSE 1.0::DOUBLE END
                     * GREATEST(0.6::DOUBLE, 1.0::DOUBLE - 0.1::DOUBLE * COALESCE(wrong_submissions, 0))
                     AS DECIMAL(18, 4))
                ELSE CAST(0 AS DECIMAL(18, 4)) END AS new_score
    FROM problem_results
)
SELECT handle, contest_id, problem_index, old_score, new_score,
       CAST(new_score - old_score AS DECIMAL(19, 4)) AS delta
FROM scored
