-- Each delimited file's first line that is not blank.
SELECT file_name, min(line_no) AS header_no, arg_min(line_text, line_no) AS header
FROM landed_lines
WHERE file_name LIKE '%.txt' AND trim(line_text, ' ') <> ''
GROUP BY file_name
