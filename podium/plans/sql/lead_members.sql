-- Standings rows of usable calls with a contest object, credited to their first member.
WITH usable AS (
    SELECT poll_id, fetched_at, request_key,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
    FROM api_responses
    WHERE endpoint = 'contest.standings'
), parsed AS (
    SELECT poll_id, fetched_at, TRY_CAST(request_key AS BIGINT) AS contest_id,
           json_transform(j, '{"result": {"contest": "JSON",
                                          "rows": [{"party": {"members": [{"handle": "VARCHAR"}]}}]}}').result AS r
    FROM usable
    WHERE j ->> '$.status' = 'OK'
), rows AS (
    SELECT poll_id, fetched_at, contest_id, unnest(r.rows) AS row, generate_subscripts(r.rows, 1) - 1 AS row_pos
    FROM parsed
    WHERE r.contest IS NOT NULL AND r.contest <> 'null'
)
SELECT poll_id, fetched_at, contest_id, CAST(row_pos AS INTEGER) AS row_pos,
       lower(row.party.members[1].handle) AS handle,
       row.party.members[1].handle AS display_name,
       CAST(len(row.party.members) AS INTEGER) AS n_members
FROM rows
WHERE row.party.members[1].handle <> ''
