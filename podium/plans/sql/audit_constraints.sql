-- Violation counts of the stored schema's key, not-null, reference and enumeration rules.
SELECT 'users' AS table_name, 'pk(handle)' AS rule,
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM users GROUP BY handle HAVING COUNT(*) > 1)) AS violations
UNION ALL SELECT 'users', 'notnull(created_at)', (SELECT COUNT(*) FROM users WHERE created_at IS NULL)
UNION ALL SELECT 'contests', 'pk(contest_id)',
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM contests GROUP BY contest_id HAVING COUNT(*) > 1))
UNION ALL SELECT 'problem_results', 'pk(handle,contest_id,problem_index)',
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM problem_results
                                               GROUP BY handle, contest_id, problem_index HAVING COUNT(*) > 1))
UNION ALL SELECT 'problem_results', 'fk_user',
       (SELECT COUNT(*) FROM problem_results r WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.handle = r.handle))
UNION ALL SELECT 'problem_results', 'fk_contest',
       (SELECT COUNT(*) FROM problem_results r WHERE NOT EXISTS (SELECT 1 FROM contests c WHERE c.contest_id = r.contest_id))
UNION ALL SELECT 'problem_results', 'notnull(score)', (SELECT COUNT(*) FROM problem_results WHERE score IS NULL)
UNION ALL SELECT 'submissions', 'pk(id)',
       (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM submissions GROUP BY id HAVING COUNT(*) > 1))
UNION ALL SELECT 'submissions', 'fk_user',
       (SELECT COUNT(*) FROM submissions s WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.handle = s.handle))
UNION ALL SELECT 'submissions', 'fk_contest',
       (SELECT COUNT(*) FROM submissions s WHERE NOT EXISTS (SELECT 1 FROM contests c WHERE c.contest_id = s.contest_id))
UNION ALL SELECT 'leaderboard_snapshots', 'fk_user',
       (SELECT COUNT(*) FROM leaderboard_snapshots s WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.handle = s.handle))
UNION ALL SELECT 'fetch_log', 'status_enum',
       (SELECT COUNT(*) FROM fetch_log WHERE status IS NULL OR status NOT IN ('success', 'error'))
UNION ALL SELECT 'contest_schedule', 'phase_enum',
       (SELECT COUNT(*) FROM contest_schedule WHERE phase IS NULL OR phase NOT IN ('OPEN', 'SET_B', 'SET_C', 'FREEZE', 'CLOSE'))
