-- Per stored contest problem: attempts, solves, solve rate, bonus holders, points and first tracked solver.
WITH per_problem AS (
    SELECT contest_id, problem_index,
           COUNT(*) FILTER (WHERE solved OR wrong_submissions > 0) AS attempted,
           COUNT(*) FILTER (WHERE solved) AS solved,
           COUNT(*) FILTER (WHERE solved AND solve_order BETWEEN 1 AND 3) AS bonus_holders,
           AVG(wrong_submissions) FILTER (WHERE solved) AS avg_wrong_when_solved,
           CAST(COALESCE(SUM(score), 0) AS DECIMAL(28, 4)) AS total_points
    FROM problem_results
    GROUP BY contest_id, problem_index
), firsts AS (
    SELECT contest_id, problem_index,
           arg_min(handle, (creation_time_seconds, id)) AS first_solver,
           MIN(creation_time_seconds) AS first_solve_seconds,
           COUNT(DISTINCT handle) AS accepted_handles
    FROM submissions
    GROUP BY contest_id, problem_index
)
SELECT p.contest_id, p.problem_index, p.attempted, p.solved,
       p.solved::DOUBLE / NULLIF(p.attempted, 0) AS solve_rate,
       p.avg_wrong_when_solved, p.bonus_holders, p.total_points,
       CAST(COALESCE(f.accepted_handles, 0) AS BIGINT) AS accepted_handles,
       f.first_solver, f.first_solve_seconds
FROM per_problem p
LEFT JOIN firsts f USING (contest_id, problem_index)
