-- Log rows in the current schema: a NULL processed count becomes 0, everything else as stored.
SELECT poll_id, run_at, status, COALESCE(contests_processed, 0) AS contests_processed, error, source
FROM fetch_log
