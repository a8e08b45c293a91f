-- Every non-blank bronze line that is not one JSON object, with its place.
SELECT file_path, line_no, line
FROM bronze_lines
WHERE NOT regexp_full_match(line, '[ \t\r\n]*')
  AND NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
