-- One row per listed submission of every usable contest.status page.
WITH usable AS (
    SELECT poll_id, request_key, page_no, fetched_at,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
    FROM api_responses
    WHERE endpoint = 'contest.status'
), parsed AS (
    SELECT poll_id, TRY_CAST(request_key AS BIGINT) AS contest_id, page_no, fetched_at,
           json_transform(j, '{"result": [{"id": "BIGINT", "creationTimeSeconds": "BIGINT", "verdict": "VARCHAR",
                                            "problem": {"index": "VARCHAR"},
                                            "author": {"members": [{"handle": "VARCHAR"}],
                                                       "participantType": "VARCHAR"}}]}').result AS r
    FROM usable
    WHERE j ->> '$.status' = 'OK'
), elems AS (
    SELECT poll_id, contest_id, page_no, fetched_at, unnest(r) AS s, generate_subscripts(r, 1) - 1 AS pos
    FROM parsed
)
SELECT poll_id, contest_id, page_no, fetched_at, CAST(pos AS INTEGER) AS pos,
       s.id AS submission_id,
       COALESCE(s.creationTimeSeconds, 0) AS creation_time_seconds,
       s.verdict AS verdict,
       COALESCE(s.problem.index, '') AS problem_index,
       s.author.members[1].handle AS lead_handle,
       s.author.participantType AS participant_type
FROM elems
