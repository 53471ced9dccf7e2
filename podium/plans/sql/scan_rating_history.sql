-- One row per rating-history entry of usable user.rating calls.
WITH usable AS (
    SELECT poll_id, fetched_at, request_key,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
    FROM api_responses
    WHERE endpoint = 'user.rating'
), parsed AS (
    SELECT poll_id, fetched_at, lower(request_key) AS handle,
           json_transform(j, '{"result": [{"contestId": "BIGINT", "contestName": "VARCHAR"}]}').result AS r
    FROM usable
    WHERE j ->> '$.status' = 'OK'
), entries AS (
    SELECT poll_id, fetched_at, handle, unnest(r) AS e, generate_subscripts(r, 1) - 1 AS entry_pos
    FROM parsed
)
SELECT poll_id, fetched_at, handle, CAST(entry_pos AS INTEGER) AS entry_pos,
       e.contestId AS contest_id, e.contestName AS contest_name
FROM entries
WHERE e.contestId IS NOT NULL
