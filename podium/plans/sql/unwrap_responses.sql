-- Every landed call classified as ok, failed or malformed, with the failure reason.
WITH calls AS (
    SELECT poll_id, endpoint, request_key, page_no, fetched_at, body,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
    FROM api_responses
)
SELECT poll_id, endpoint, request_key, page_no, fetched_at,
       CASE WHEN body IS NULL THEN 'failed'
            WHEN j IS NULL THEN 'malformed'
            WHEN j ->> '$.status' = 'OK' THEN 'ok'
            ELSE 'failed' END AS outcome,
       CASE WHEN body IS NULL THEN 'no response'
            WHEN j IS NULL OR j ->> '$.status' = 'OK' THEN NULL
            ELSE COALESCE(NULLIF(j ->> '$.comment', ''), 'no comment') END AS reason
FROM calls
