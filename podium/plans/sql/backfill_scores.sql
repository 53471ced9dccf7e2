-- Solved results still at zero get the policy score; every other row keeps its score.
SELECT handle, contest_id, problem_index, problem_rating, verdict, wrong_submissions, solved,
       solve_order, solve_rank,
       CASE WHEN solved AND score = 0 THEN CAST(100.0::DOUBLE
                 * COALESCE(problem_rating::DOUBLE / 1000.0::DOUBLE, 1.0::DOUBLE)
                 * CASE WHEN solve_order BETWEEN 1 AND 3 THEN 1.5::DOUBLE ELSE 1.0::DOUBLE END
                 * GREATEST(0.6::DOUBLE, 1.0::DOUBLE - 0.1::DOUBLE * COALESCE(wrong_submissions, 0))
                 AS DECIMAL(18, 4))
            ELSE score END AS score,
       computed_at
FROM problem_results
