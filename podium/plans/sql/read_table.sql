-- Solved results of contest 2041, four columns, duplicates kept.
SELECT handle, contest_id, problem_index, score
FROM problem_results
WHERE contest_id = 2041 AND solved = TRUE
