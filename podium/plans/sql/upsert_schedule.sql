-- Known phases moved 30 minutes later with a 'Moved: ' label, plus an extra-time phase an hour after the last.
WITH updates AS (
    SELECT phase, 'Moved: ' || label AS label, at_time + INTERVAL 30 MINUTE AS at_time
    FROM contest_schedule
    WHERE phase IN ('OPEN', 'SET_B', 'SET_C', 'FREEZE', 'CLOSE')
    UNION ALL
    SELECT 'EXTRA', 'Extra time', MAX(at_time) + INTERVAL 1 HOUR FROM contest_schedule
    HAVING MAX(at_time) IS NOT NULL
)
SELECT phase, label, at_time FROM updates
UNION ALL
SELECT phase, label, at_time FROM contest_schedule
WHERE phase NOT IN (SELECT phase FROM updates)
