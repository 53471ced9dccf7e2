-- Roster and listed standings paths merged into one result per key, the listed path winning.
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
earliest_call AS (
    SELECT contest_id, poll_id, fetched_at, page_no
    FROM standings_calls
    WHERE j ->> '$.status' = 'OK'
    QUALIFY row_number() OVER (PARTITION BY contest_id ORDER BY fetched_at, poll_id, page_no) = 1
),
roster_cells AS (
    SELECT c.contest_id, c.row_pos, c.handle, c.display_name, c.poll_id, c.fetched_at, 0 AS prio,
           unnest(range(LEAST(COALESCE(len(c.problems), 0), COALESCE(len(c.results), 0)))) AS i,
           c.problems, c.results
    FROM credited c JOIN earliest_call e USING (contest_id, poll_id, fetched_at, page_no)
    WHERE c.contest_id IN (SELECT contest_id FROM new_contests) AND c.handle IN (SELECT handle FROM roster)
), listed_cells AS (
    SELECT c.contest_id, c.row_pos, c.handle, c.display_name, c.poll_id, c.fetched_at, 1 AS prio,
           unnest(range(LEAST(COALESCE(len(c.problems), 0), COALESCE(len(c.results), 0)))) AS i,
           c.problems, c.results
    FROM credited c JOIN earliest_call e USING (contest_id, poll_id, fetched_at, page_no)
    WHERE c.contest_id IN (SELECT contest_id FROM listed)
), cells AS (
    SELECT contest_id, row_pos, handle, i AS pos, problems[i + 1].index AS problem_index,
           problems[i + 1].rating AS problem_rating,
           COALESCE(results[i + 1].points, 0.0) > 0 AS solved,
           CASE WHEN COALESCE(results[i + 1].points, 0.0) > 0 THEN 'OK' END AS verdict,
           COALESCE(results[i + 1].rejectedAttemptCount, 0) AS wrong_submissions, prio FROM roster_cells
    UNION ALL
    SELECT contest_id, row_pos, handle, i AS pos, problems[i + 1].index AS problem_index,
           problems[i + 1].rating AS problem_rating,
           COALESCE(results[i + 1].points, 0.0) > 0 AS solved,
           CASE WHEN COALESCE(results[i + 1].points, 0.0) > 0 THEN 'OK' END AS verdict,
           COALESCE(results[i + 1].rejectedAttemptCount, 0) AS wrong_submissions, prio FROM listed_cells
), combined AS (
    SELECT handle, contest_id, problem_index, problem_rating, verdict, wrong_submissions, solved,
           CASE WHEN prio = 1 THEN 'listed' ELSE 'roster' END AS path
    FROM cells
    QUALIFY row_number() OVER (PARTITION BY handle, contest_id, problem_index ORDER BY prio DESC, row_pos DESC, pos DESC) = 1
)
SELECT * FROM combined
