-- Newest ten log rows formatted for display.
SELECT CAST(row_number() OVER (ORDER BY run_at DESC, source ASC NULLS LAST, poll_id DESC) AS INTEGER) AS pos,
       strftime(run_at, '%Y-%m-%d %H:%M:%S') AS run_at_text,
       status,
       CASE WHEN source IS NULL OR source = '' THEN '-' ELSE source END AS source,
       contests_processed,
       CASE WHEN error IS NULL OR error = '' THEN NULL
            ELSE substr(split_part(error, chr(10), 1), 1, 60) END AS error_head
FROM fetch_log
QUALIFY pos <= 10
