-- Pages kept by the paging stop rule, per (poll, contest) run in page order.
WITH calls AS (
    SELECT poll_id, TRY_CAST(request_key AS BIGINT) AS contest_id, page_no, fetched_at,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
    FROM api_responses
    WHERE endpoint = 'contest.status'
), pages AS (
    SELECT poll_id, contest_id, page_no, fetched_at,
           COALESCE(j ->> '$.status' = 'OK', FALSE) AS ok,
           json_transform(j, '{"result": [{"creationTimeSeconds": "BIGINT"}]}').result AS r
    FROM calls
), starts AS (
    SELECT poll_id, CAST(floor(epoch(MIN(fetched_at))) AS BIGINT) - 1200 AS cutoff
    FROM calls
    GROUP BY poll_id
), flagged AS (
    SELECT p.poll_id, p.contest_id, p.page_no, p.fetched_at,
           CAST(COALESCE(len(p.r), 0) AS INTEGER) AS n_rows,
           list_min(list_transform(p.r, lambda x: COALESCE(x.creationTimeSeconds, 0))) AS min_creation,
           p.ok AND COALESCE(len(p.r), 0) > 0 AS good, s.cutoff
    FROM pages p JOIN starts s USING (poll_id)
), walked AS (
    SELECT *,
           COALESCE(MAX(CASE WHEN NOT good OR min_creation < cutoff THEN 1 ELSE 0 END) OVER (
               PARTITION BY poll_id, contest_id ORDER BY page_no, fetched_at
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS blocked
    FROM flagged
)
SELECT poll_id, contest_id, page_no, n_rows, min_creation
FROM walked
WHERE good AND blocked = 0
