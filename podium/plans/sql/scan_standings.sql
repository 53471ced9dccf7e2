-- One header row per usable standings call that carries a contest object.
WITH usable AS (
    SELECT poll_id, fetched_at, request_key,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
    FROM api_responses
    WHERE endpoint = 'contest.standings'
), parsed AS (
    SELECT poll_id, fetched_at, TRY_CAST(request_key AS BIGINT) AS contest_id,
           json_transform(j, '{"result": {"contest": {"name": "VARCHAR", "startTimeSeconds": "BIGINT",
                                                      "durationSeconds": "INTEGER"},
                                          "problems": ["JSON"], "rows": ["JSON"]}}').result AS r
    FROM usable
    WHERE j ->> '$.status' = 'OK'
)
SELECT poll_id, fetched_at, contest_id, r.contest.name AS name,
       COALESCE(r.contest.startTimeSeconds, 0) AS start_seconds,
       COALESCE(r.contest.durationSeconds, 0) AS duration_seconds,
       CAST(COALESCE(len(r.problems), 0) AS INTEGER) AS n_problems,
       CAST(COALESCE(len(r.rows), 0) AS INTEGER) AS n_rows
FROM parsed
WHERE r.contest IS NOT NULL
