-- Rows left per table after removing nameless users and contests with an unknown start, with dependants.
WITH gone_users AS (SELECT handle FROM users WHERE display_name IS NULL OR display_name = ''
), gone_contests AS (SELECT contest_id FROM contests WHERE start_time = TIMESTAMPTZ '1970-01-01 00:00:00+00')
SELECT 'users' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_left FROM users WHERE handle NOT IN (SELECT handle FROM gone_users)
UNION ALL SELECT 'contests', COUNT(*) FROM contests WHERE contest_id NOT IN (SELECT contest_id FROM gone_contests)
UNION ALL SELECT 'problem_results', COUNT(*) FROM problem_results
    WHERE handle NOT IN (SELECT handle FROM gone_users) AND contest_id NOT IN (SELECT contest_id FROM gone_contests)
UNION ALL SELECT 'submissions', COUNT(*) FROM submissions
    WHERE handle NOT IN (SELECT handle FROM gone_users) AND contest_id NOT IN (SELECT contest_id FROM gone_contests)
UNION ALL SELECT 'leaderboard_snapshots', COUNT(*) FROM leaderboard_snapshots WHERE handle NOT IN (SELECT handle FROM gone_users)
