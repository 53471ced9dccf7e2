-- Per-problem result rows of credited standings rows, results paired with problems by position.
WITH usable AS (
    SELECT poll_id, fetched_at, request_key,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
    FROM api_responses
    WHERE endpoint = 'contest.standings'
), parsed AS (
    SELECT poll_id, fetched_at, TRY_CAST(request_key AS BIGINT) AS contest_id,
           json_transform(j, '{"result": {"contest": "JSON",
                                          "problems": [{"index": "VARCHAR", "rating": "INTEGER"}],
                                          "rows": [{"party": {"members": [{"handle": "VARCHAR"}]},
                                                    "problemResults": [{"points": "DOUBLE",
                                                                        "rejectedAttemptCount": "INTEGER"}]}]}}'
           ).result AS r
    FROM usable
    WHERE j ->> '$.status' = 'OK'
), rows AS (
    SELECT poll_id, fetched_at, contest_id, r.problems AS problems,
           unnest(r.rows) AS row, generate_subscripts(r.rows, 1) - 1 AS row_pos
    FROM parsed
    WHERE r.contest IS NOT NULL AND r.contest <> 'null'
), credited AS (
    SELECT poll_id, fetched_at, contest_id, row_pos, problems, row.problemResults AS results,
           lower(row.party.members[1].handle) AS handle
    FROM rows
    WHERE row.party.members[1].handle <> ''
), cells AS (
    SELECT poll_id, fetched_at, contest_id, row_pos, handle, problems, results,
           unnest(range(LEAST(COALESCE(len(problems), 0), COALESCE(len(results), 0)))) AS i
    FROM credited
)
SELECT poll_id, fetched_at, contest_id, CAST(row_pos AS INTEGER) AS row_pos, handle,
       problems[i + 1].index AS problem_index,
       problems[i + 1].rating AS problem_rating,
       COALESCE(results[i + 1].points, 0.0) AS points,
       COALESCE(results[i + 1].points, 0.0) > 0 AS solved,
       CASE WHEN COALESCE(results[i + 1].points, 0.0) > 0 THEN 'OK' END AS verdict,
       COALESCE(results[i + 1].rejectedAttemptCount, 0) AS wrong_submissions
FROM cells
