-- Solve ranks written into solved results, which are rescored with their stored wrong counts.
WITH firsts AS (
    SELECT contest_id, problem_index, handle, id, creation_time_seconds
    FROM submissions
    QUALIFY row_number() OVER (PARTITION BY handle, contest_id, problem_index
                               ORDER BY creation_time_seconds, id) = 1
), ranks AS (
    SELECT contest_id, problem_index, handle,
           CAST(row_number() OVER (PARTITION BY contest_id, problem_index
                                   ORDER BY creation_time_seconds, id) AS INTEGER) AS rnk
    FROM firsts
), joined AS (
    SELECT r.*, k.rnk, (r.solved AND k.rnk IS NOT NULL) AS hit
    FROM problem_results r
    LEFT JOIN ranks k USING (handle, contest_id, problem_index)
)
SELECT handle, contest_id, problem_index, problem_rating, verdict, wrong_submissions, solved,
       CASE WHEN hit THEN rnk ELSE solve_order END AS solve_order,
       CASE WHEN hit THEN rnk ELSE solve_rank END AS solve_rank,
       CASE WHEN hit THEN CAST(100.0::DOUBLE
                 * COALESCE(problem_rating::DOUBLE / 1000.0::DOUBLE, 1.0::DOUBLE)
                 * CASE WHEN rnk BETWEEN 1 AND 3 THEN 1.5::DOUBLE ELSE 1.0::DOUBLE END
                 * GREATEST(0.6::DOUBLE, 1.0::DOUBLE - 0.1::DOUBLE * COALESCE(wrong_submissions, 0))
                 AS DECIMAL(18, 4))
            ELSE score END AS score,
       computed_at
FROM joined
