-- Signed ASCII integer lines of the listed-contest file, repeats kept.
WITH lines AS (
    SELECT line_no,
           regexp_replace(regexp_replace(line, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', ''),
                          '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '') AS text
    FROM list_files
    WHERE file_name = 'contests.txt'
)
SELECT line_no, TRY_CAST(text AS BIGINT) AS contest_id
FROM lines
WHERE regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL
