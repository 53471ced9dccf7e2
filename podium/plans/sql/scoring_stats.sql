-- Results compared before and after backfill and rank application.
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
),
after AS (
    SELECT r.handle, r.contest_id, r.problem_index, r.score AS old_score, r.solve_rank AS old_rank,
           r.solved,
           CASE WHEN r.solved AND k.rnk IS NOT NULL THEN k.rnk ELSE r.solve_rank END AS new_rank,
           CASE WHEN r.solved AND k.rnk IS NOT NULL THEN CAST(100.0::DOUBLE
                 * COALESCE(r.problem_rating::DOUBLE / 1000.0::DOUBLE, 1.0::DOUBLE)
                 * CASE WHEN k.rnk BETWEEN 1 AND 3 THEN 1.5::DOUBLE ELSE 1.0::DOUBLE END
                 * GREATEST(0.6::DOUBLE, 1.0::DOUBLE - 0.1::DOUBLE * COALESCE(r.wrong_submissions, 0))
                 AS DECIMAL(18, 4))
                WHEN r.solved AND r.score = 0 THEN CAST(100.0::DOUBLE
                 * COALESCE(r.problem_rating::DOUBLE / 1000.0::DOUBLE, 1.0::DOUBLE)
                 * CASE WHEN r.solve_order BETWEEN 1 AND 3 THEN 1.5::DOUBLE ELSE 1.0::DOUBLE END
                 * GREATEST(0.6::DOUBLE, 1.0::DOUBLE - 0.1::DOUBLE * COALESCE(r.wrong_submissions, 0))
                 AS DECIMAL(18, 4))
                ELSE r.score END AS new_score
    FROM problem_results r
    LEFT JOIN ranks k USING (handle, contest_id, problem_index)
)
SELECT CAST(COUNT(*) FILTER (WHERE solved AND old_score = 0 AND new_score <> 0) AS BIGINT) AS backfilled,
       CAST(COALESCE(SUM(new_score) FILTER (WHERE solved AND old_score = 0 AND new_score <> 0), 0) AS DECIMAL(28, 4)) AS backfilled_points,
       CAST(COUNT(*) FILTER (WHERE old_rank IS DISTINCT FROM new_rank) AS BIGINT) AS ranked,
       CAST(COUNT(*) FILTER (WHERE old_score IS DISTINCT FROM new_score) AS BIGINT) AS rescored,
       CAST(0 AS BIGINT) AS attempts_changed
FROM after
