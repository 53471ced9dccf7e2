-- Accepted tracked submissions with stored user and contest attributes; unknown keys dropped.
WITH lines AS (
    SELECT line_no,
           regexp_replace(regexp_replace(line, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '') AS text
    FROM list_files
    WHERE file_name = 'handles.txt'
), roster AS (
    SELECT lower(text) AS handle, MIN(line_no) AS first_line
    FROM lines WHERE text <> '' AND NOT starts_with(text, '#')
    GROUP BY lower(text)
),
status_calls AS (
    SELECT poll_id, request_key, page_no, fetched_at,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
    FROM api_responses
    WHERE endpoint = 'contest.status'
), status_parsed AS (
    SELECT poll_id, TRY_CAST(request_key AS BIGINT) AS contest_id, page_no, fetched_at,
           json_transform(j, '{"result": [{"id": "BIGINT", "creationTimeSeconds": "BIGINT", "verdict": "VARCHAR",
                                            "problem": {"index": "VARCHAR"},
                                            "author": {"members": [{"handle": "VARCHAR"}]}}]}').result AS r
    FROM status_calls
    WHERE j ->> '$.status' = 'OK'
), elems AS (
    SELECT poll_id, contest_id, page_no, fetched_at, unnest(r) AS s, generate_subscripts(r, 1) - 1 AS pos
    FROM status_parsed
), sightings AS (
    SELECT s.id AS id, lower(s.author.members[1].handle) AS handle, s.author.members[1].handle AS display_name,
           contest_id, COALESCE(s.problem.index, '') AS problem_index,
           COALESCE(s.creationTimeSeconds, 0) AS creation_time_seconds,
           fetched_at, poll_id, page_no, pos
    FROM elems
    WHERE s.verdict = 'OK' AND s.author.members[1].handle IS NOT NULL
      AND lower(s.author.members[1].handle) IN (SELECT handle FROM roster)
), accepted AS (
    SELECT id, handle, contest_id, problem_index, creation_time_seconds, fetched_at AS first_fetched_at
    FROM sightings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, poll_id, page_no, pos) = 1
)
SELECT a.id, a.handle, u.display_name, a.contest_id, c.name AS contest_name, a.problem_index, a.creation_time_seconds
FROM accepted a JOIN users u USING (handle) JOIN contests c USING (contest_id)
