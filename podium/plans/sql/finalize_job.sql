-- Next problem_results after re-ranking and refreshing wrong counts of touched solved results.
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
),
kept_pages AS (
    SELECT poll_id, contest_id, page_no, fetched_at FROM (
        SELECT *,
               COALESCE(MAX(CASE WHEN NOT good OR min_creation < cutoff THEN 1 ELSE 0 END) OVER (
                   PARTITION BY poll_id, contest_id ORDER BY page_no, fetched_at
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS blocked
        FROM (
            SELECT p.poll_id, p.contest_id, p.page_no, p.fetched_at,
                   list_min(list_transform(p.r, lambda x: COALESCE(x.creationTimeSeconds, 0))) AS min_creation,
                   COALESCE(p.j ->> '$.status' = 'OK', FALSE) AND COALESCE(len(p.r), 0) > 0 AS good,
                   s.cutoff
            FROM (SELECT poll_id, TRY_CAST(request_key AS BIGINT) AS contest_id, page_no, fetched_at, j,
                         json_transform(j, '{"result": [{"creationTimeSeconds": "BIGINT"}]}').result AS r
                  FROM status_calls) p
            JOIN (SELECT poll_id, CAST(floor(epoch(MIN(fetched_at))) AS BIGINT) - 1200 AS cutoff
                  FROM status_calls GROUP BY poll_id) s USING (poll_id)
        )
    )
    WHERE good AND blocked = 0
), kept_accepted AS (
    SELECT * FROM sightings
    WHERE (poll_id, contest_id, page_no, fetched_at) IN (SELECT poll_id, contest_id, page_no, fetched_at FROM kept_pages)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, poll_id, page_no, pos) = 1
), next_submissions AS (
    SELECT COALESCE(a.id, s.id) AS id,
           CASE WHEN a.id IS NOT NULL THEN a.handle ELSE s.handle END AS handle,
           CASE WHEN a.id IS NOT NULL THEN a.contest_id ELSE s.contest_id END AS contest_id,
           CASE WHEN a.id IS NOT NULL THEN a.problem_index ELSE s.problem_index END AS problem_index,
           CASE WHEN a.id IS NOT NULL THEN 'OK' ELSE s.verdict END AS verdict,
           CASE WHEN a.id IS NOT NULL THEN a.creation_time_seconds ELSE s.creation_time_seconds END AS creation_time_seconds,
           CASE WHEN s.id IS NOT NULL THEN s.fetched_at ELSE a.fetched_at END AS fetched_at
    FROM submissions s FULL OUTER JOIN kept_accepted a ON a.id = s.id
),
scoped AS (
    SELECT * FROM next_submissions
    WHERE (contest_id, problem_index) IN (SELECT contest_id, problem_index FROM accepted)
), firsts AS (
    SELECT contest_id, problem_index, handle, id, creation_time_seconds
    FROM scoped
    QUALIFY row_number() OVER (PARTITION BY handle, contest_id, problem_index
                               ORDER BY creation_time_seconds, id) = 1
), ranks AS (
    SELECT contest_id, problem_index, handle,
           CAST(row_number() OVER (PARTITION BY contest_id, problem_index
                                   ORDER BY creation_time_seconds, id) AS INTEGER) AS rnk
    FROM firsts
), reranked AS (
    SELECT r.handle, r.contest_id, r.problem_index, r.problem_rating, r.verdict, r.wrong_submissions, r.solved,
           CASE WHEN r.solved AND k.rnk IS NOT NULL THEN k.rnk ELSE r.solve_order END AS solve_order,
           CASE WHEN r.solved AND k.rnk IS NOT NULL THEN k.rnk ELSE r.solve_rank END AS solve_rank,
           CASE WHEN r.solved AND k.rnk IS NOT NULL THEN CAST(100.0::DOUBLE
                 * COALESCE(r.problem_rating::DOUBLE / 1000.0::DOUBLE, 1.0::DOUBLE)
                 * CASE WHEN k.rnk BETWEEN 1 AND 3 THEN 1.5::DOUBLE ELSE 1.0::DOUBLE END
                 * GREATEST(0.6::DOUBLE, 1.0::DOUBLE - 0.1::DOUBLE * COALESCE(r.wrong_submissions, 0))
                 AS DECIMAL(18, 4))
                ELSE r.score END AS score,
           r.computed_at
    FROM problem_results r
    LEFT JOIN ranks k USING (handle, contest_id, problem_index)
),
standings_calls AS (
    SELECT poll_id, fetched_at, page_no, TRY_CAST(request_key AS BIGINT) AS contest_id,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
    FROM api_responses
    WHERE endpoint = 'contest.standings'
), fetched AS (
    SELECT DISTINCT contest_id FROM standings_calls WHERE j ->> '$.status' = 'OK'
), latest AS (
    SELECT contest_id,
           json_transform(j, '{"result": {"problems": [{"index": "VARCHAR"}],
                                          "rows": [{"party": {"members": [{"handle": "VARCHAR"}]},
                                                    "problemResults": [{"rejectedAttemptCount": "INTEGER"}]}]}}'
           ).result AS r
    FROM standings_calls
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
), credited_latest AS (
    SELECT contest_id, n_problems, row_pos, lower(row.party.members[1].handle) AS handle,
           row.problemResults AS results
    FROM rows
    WHERE row.party.members[1].handle <> ''
), counts AS (
    SELECT c.contest_id, c.handle, l.problem_index,
           arg_max(COALESCE(c.results[l.i + 1].rejectedAttemptCount, 0), c.row_pos) AS wrong
    FROM credited_latest c
    JOIN last_pos l ON l.contest_id = c.contest_id AND l.i < LEAST(c.n_problems, COALESCE(len(c.results), 0))
    GROUP BY c.contest_id, c.handle, l.problem_index
),
marked AS (
    SELECT r.*, CAST(COALESCE(k.wrong, 0) AS INTEGER) AS fresh,
           r.solved AND (r.contest_id, r.problem_index) IN (SELECT contest_id, problem_index FROM accepted)
                    AND r.contest_id IN (SELECT contest_id FROM fetched) AS target
    FROM reranked r
    LEFT JOIN counts k ON k.contest_id = r.contest_id AND k.handle = r.handle AND k.problem_index = r.problem_index
)
SELECT handle, contest_id, problem_index, problem_rating, verdict,
       CASE WHEN target THEN fresh ELSE wrong_submissions END AS wrong_submissions,
       solved, solve_order, solve_rank,
       CASE WHEN target THEN CAST(100.0::DOUBLE
                 * COALESCE(problem_rating::DOUBLE / 1000.0::DOUBLE, 1.0::DOUBLE)
                 * CASE WHEN solve_rank BETWEEN 1 AND 3 THEN 1.5::DOUBLE ELSE 1.0::DOUBLE END
                 * GREATEST(0.6::DOUBLE, 1.0::DOUBLE - 0.1::DOUBLE * COALESCE(fresh, 0))
                 AS DECIMAL(18, 4)) ELSE score END AS score,
       computed_at
FROM marked
