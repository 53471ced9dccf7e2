-- Next submissions table: accepted tracked submissions of the pages the stop rule keeps, once per id.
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
)
SELECT * FROM next_submissions
