-- Every contest id in the stored, discovered or listed sets, numbered in ascending order.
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
), lines_c AS (
    SELECT line_no,
           regexp_replace(regexp_replace(line, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', ''),
                          '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '') AS text
    FROM list_files
    WHERE file_name = 'contests.txt'
), listed AS (
    SELECT line_no, TRY_CAST(text AS BIGINT) AS contest_id
    FROM lines_c
    WHERE regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL
), ids AS (
    SELECT contest_id FROM contests UNION SELECT contest_id FROM discovered UNION SELECT contest_id FROM listed
)
SELECT contest_id, row_number() OVER (ORDER BY contest_id) AS pos,
       contest_id IN (SELECT contest_id FROM contests) AS in_stored,
       contest_id IN (SELECT contest_id FROM discovered) AS in_discovered,
       contest_id IN (SELECT contest_id FROM listed) AS in_listed
FROM ids
