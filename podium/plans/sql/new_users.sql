-- Credited handles seen in this batch that are not stored users, with their first-seen spelling.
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
standings_calls AS (
    SELECT poll_id, fetched_at, page_no, TRY_CAST(request_key AS BIGINT) AS contest_id,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
    FROM api_responses
    WHERE endpoint = 'contest.standings'
), standings_parsed AS (
    SELECT poll_id, fetched_at, page_no, contest_id,
           json_transform(j, '{"result": {"contest": "JSON",
                                          "problems": [{"index": "VARCHAR", "rating": "INTEGER"}],
                                          "rows": [{"party": {"members": [{"handle": "VARCHAR"}]},
                                                    "problemResults": [{"points": "DOUBLE",
                                                                        "rejectedAttemptCount": "INTEGER"}]}]}}'
           ).result AS r
    FROM standings_calls
    WHERE j ->> '$.status' = 'OK'
), standings_rows AS (
    SELECT poll_id, fetched_at, page_no, contest_id, r.problems AS problems,
           unnest(r.rows) AS row, generate_subscripts(r.rows, 1) - 1 AS row_pos
    FROM standings_parsed
    WHERE r.contest IS NOT NULL AND r.contest <> 'null'
), credited AS (
    SELECT poll_id, fetched_at, page_no, contest_id, row_pos, problems, row.problemResults AS results,
           lower(row.party.members[1].handle) AS handle, row.party.members[1].handle AS display_name,
           CAST(len(row.party.members) AS INTEGER) AS n_members
    FROM standings_rows
    WHERE row.party.members[1].handle <> ''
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
seen AS (
    SELECT c.handle, c.display_name, c.fetched_at, c.poll_id, CAST(c.row_pos AS BIGINT) AS p1, CAST(0 AS BIGINT) AS p2
    FROM credited c
    WHERE c.contest_id IN (SELECT contest_id FROM listed) OR c.handle IN (SELECT handle FROM roster)
    UNION ALL
    SELECT handle, display_name, fetched_at, poll_id, CAST(page_no AS BIGINT), CAST(pos AS BIGINT) FROM sightings
), first_seen AS (
    SELECT handle, display_name FROM seen
    QUALIFY row_number() OVER (PARTITION BY handle ORDER BY fetched_at, poll_id, p1, p2) = 1
)
SELECT handle, display_name FROM first_seen WHERE handle NOT IN (SELECT handle FROM users)
