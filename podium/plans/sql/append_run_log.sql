-- Stored log rows, empty text as NULL, plus this run's three path rows under the next poll id.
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
lines_c AS (
    SELECT line_no,
           regexp_replace(regexp_replace(line, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', ''), '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '') AS text
    FROM list_files
    WHERE file_name = 'contests.txt'
), listed AS (
    SELECT line_no, TRY_CAST(text AS BIGINT) AS contest_id
    FROM lines_c
    WHERE regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL
),
rating AS (
    SELECT poll_id, fetched_at, lower(request_key) AS handle,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
    FROM api_responses
    WHERE endpoint = 'user.rating'
), earliest_rating AS (
    SELECT poll_id, fetched_at, handle,
           json_transform(j, '{"result": [{"contestId": "BIGINT", "contestName": "VARCHAR"}]}').result AS r
    FROM rating
    WHERE j ->> '$.status' = 'OK'
    QUALIFY row_number() OVER (PARTITION BY handle ORDER BY fetched_at, poll_id) = 1
), entries AS (
    SELECT handle, unnest(r) AS e, generate_subscripts(r, 1) - 1 AS entry_pos FROM earliest_rating
), discovered AS (
    SELECT e.contestId AS contest_id, arg_min(e.contestName, (ro.first_line, n.entry_pos)) AS contest_name
    FROM entries n JOIN roster ro USING (handle)
    WHERE e.contestId IS NOT NULL
    GROUP BY e.contestId
),
new_contests AS (
    SELECT contest_id, contest_name FROM discovered WHERE contest_id NOT IN (SELECT contest_id FROM contests)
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
),
standings_outcomes AS (
    SELECT TRY_CAST(request_key AS BIGINT) AS contest_id,
           COALESCE(CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT'
                         THEN body ->> '$.status' = 'OK' END END, FALSE) AS usable
    FROM api_responses
    WHERE endpoint = 'contest.standings'
), next_poll AS (SELECT COALESCE(MAX(poll_id), 0) + 1 AS p FROM fetch_log
), paths AS (
    SELECT 'handles.txt' AS source, (SELECT COUNT(*) FROM new_contests) AS processed,
           (SELECT COUNT(*) FROM standings_outcomes WHERE NOT usable
              AND contest_id IN (SELECT contest_id FROM new_contests)) AS failed
    UNION ALL
    SELECT 'contests.txt', (SELECT COUNT(*) FROM listed),
           (SELECT COUNT(*) FROM standings_outcomes WHERE NOT usable AND contest_id IN (SELECT contest_id FROM listed))
    UNION ALL
    SELECT 'submissions', (SELECT COUNT(*) FROM accepted), 0
)
SELECT poll_id, run_at, status, COALESCE(contests_processed, 0) AS contests_processed,
       NULLIF(error, '') AS error, NULLIF(source, '') AS source
FROM fetch_log
UNION ALL
SELECT (SELECT p FROM next_poll), TIMESTAMPTZ '2026-11-19 00:00:00+00',
       CASE WHEN failed > 0 THEN 'error' ELSE 'success' END,
       CAST(processed AS INTEGER),
       CASE WHEN failed > 0 THEN 'failed: ' || failed END,
       source
FROM paths
