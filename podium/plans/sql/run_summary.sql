-- Totals per stored run; error when a non-submission path failed.
SELECT poll_id, MIN(run_at) AS run_at,
       CAST(COALESCE(SUM(contests_processed) FILTER (WHERE source IN ('handles.txt', 'contests.txt')), 0) AS BIGINT)
           AS standings_processed,
       CAST(COALESCE(SUM(contests_processed) FILTER (WHERE source = 'submissions'), 0) AS BIGINT)
           AS submissions_processed,
       CAST(COUNT(*) AS BIGINT) AS paths,
       CASE WHEN bool_or(COALESCE(source, '') <> 'submissions' AND status = 'error') THEN 'error'
            ELSE 'success' END AS status
FROM fetch_log
GROUP BY poll_id
