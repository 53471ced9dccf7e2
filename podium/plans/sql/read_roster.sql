-- Distinct lowercased handles of the tracked-handle file with the first line giving each.
WITH lines AS (
    SELECT line_no,
           regexp_replace(regexp_replace(line, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+', ''),
                          '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '') AS text
    FROM list_files
    WHERE file_name = 'handles.txt'
)
SELECT lower(text) AS handle, MIN(line_no) AS first_line
FROM lines
WHERE text <> '' AND NOT starts_with(text, '#')
GROUP BY lower(text)
