-- Wrong-attempt count per (contest, handle, problem) from each contest's latest usable standings.
WITH calls AS (
    SELECT poll_id, fetched_at, page_no, TRY_CAST(request_key AS BIGINT) AS contest_id,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
    FROM api_responses
    WHERE endpoint = 'contest.standings'
), latest AS (
    SELECT contest_id,
           json_transform(j, '{"result": {"problems": [{"index": "VARCHAR"}],
                                          "rows": [{"party": {"members": [{"handle": "VARCHAR"}]},
                                                    "problemResults": [{"rejectedAttemptCount": "INTEGER"}]}]}}'
           ).result AS r
    FROM calls
    WHERE j ->> '$.status' = 'OK'
    QUALIFY row_number() OVER (PARTITION BY contest_id ORDER BY fetched_at DESC, poll_id DESC, page_no DESC) = 1
), problems AS (
    SELECT contest_id, unnest(r.problems).index AS problem_index, generate_subscripts(r.problems, 1) - 1 AS i
    FROM latest
), last_pos AS (
    SELECT contest_id, problem_index, MAX(i) AS i FROM problems GROUP BY contest_id, problem_index
), rows AS (
    SELECT contest_id, len(r.problems) AS n_problems, unnest(r.rows) AS row,
           generate_subscripts(r.rows, 1) - 1 AS row_pos
    FROM latest
), credited AS (
    SELECT contest_id, n_problems, row_pos, lower(row.party.members[1].handle) AS handle,
           row.problemResults AS results
    FROM rows
    WHERE row.party.members[1].handle <> ''
)
SELECT c.contest_id, c.handle, l.problem_index,
       CAST(arg_max(COALESCE(c.results[l.i + 1].rejectedAttemptCount, 0), c.row_pos) AS INTEGER) AS wrong_submissions
FROM credited c
JOIN last_pos l ON l.contest_id = c.contest_id AND l.i < LEAST(c.n_problems, COALESCE(len(c.results), 0))
GROUP BY c.contest_id, c.handle, l.problem_index
