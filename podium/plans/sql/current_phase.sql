-- Phase in force and seconds to the next boundary at every distinct landed call time.
WITH times AS (SELECT DISTINCT fetched_at AS t FROM api_responses)
SELECT t,
       (SELECT phase FROM contest_schedule s WHERE s.at_time <= times.t
        ORDER BY s.at_time DESC, s.phase DESC LIMIT 1) AS phase,
       (SELECT CAST(MIN(epoch(s.at_time)) - epoch(times.t) AS BIGINT) FROM contest_schedule s
        WHERE s.at_time > times.t) AS seconds_to_next
FROM times
