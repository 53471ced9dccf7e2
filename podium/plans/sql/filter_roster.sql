-- Credited standings rows whose lowercased lead member is tracked.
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
)
SELECT poll_id, fetched_at, contest_id, CAST(row_pos AS INTEGER) AS row_pos, handle, display_name, n_members
FROM credited
WHERE handle IN (SELECT handle FROM roster)
