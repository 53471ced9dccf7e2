-- Contest rows from each contest's earliest usable standings header, names falling back to discovery.
WITH lines AS (
    SELECT line_no,
           regexp_replace(regexp_replace(line, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', ''),
                          '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '') AS text
    FROM list_files
    WHERE file_name = 'handles.txt'
), roster AS (
    SELECT lower(text) AS handle, MIN(line_no) AS first_line
    FROM lines WHERE text <> '' AND NOT starts_with(text, '#')
    GROUP BY lower(text)
), rating AS (
    SELECT poll_id, fetched_at, lower(request_key) AS handle,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
    FROM api_responses
    WHERE endpoint = 'user.rating'
), earliest AS (
    SELECT poll_id, fetched_at, handle,
           json_transform(j, '{"result": [{"contestId": "BIGINT", "contestName": "VARCHAR"}]}').result AS r
    FROM rating
    WHERE j ->> '$.status' = 'OK'
    QUALIFY row_number() OVER (PARTITION BY handle ORDER BY fetched_at, poll_id) = 1
), entries AS (
    SELECT handle, unnest(r) AS e, generate_subscripts(r, 1) - 1 AS entry_pos FROM earliest
), discovered AS (
    SELECT e.contestId AS contest_id, arg_min(e.contestName, (ro.first_line, n.entry_pos)) AS contest_name
    FROM entries n JOIN roster ro USING (handle)
    WHERE e.contestId IS NOT NULL
    GROUP BY e.contestId
), standings AS (
    SELECT poll_id, fetched_at, page_no, TRY_CAST(request_key AS BIGINT) AS contest_id,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
    FROM api_responses
    WHERE endpoint = 'contest.standings'
), headers AS (
    SELECT poll_id, fetched_at, page_no, contest_id,
           json_transform(j, '{"result": {"contest": {"name": "VARCHAR", "startTimeSeconds": "BIGINT",
                                                      "durationSeconds": "INTEGER"}}}').result.contest AS c
    FROM standings
    WHERE j ->> '$.status' = 'OK'
), first AS (
    SELECT * FROM headers WHERE c IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contest_id ORDER BY fetched_at, poll_id, page_no) = 1
)
SELECT f.contest_id, COALESCE(NULLIF(f.c.name, ''), d.contest_name, '') AS name,
       make_timestamp(COALESCE(f.c.startTimeSeconds, 0) * 1000000) AS start_time,
       COALESCE(f.c.durationSeconds, 0) AS duration_seconds
FROM first f LEFT JOIN discovered d USING (contest_id)
