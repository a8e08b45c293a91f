-- Good bronze lines lacking a country, state or city, and which of the three they lack.
WITH good AS (
  SELECT file_path, line_no, line FROM bronze_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
m AS (
  SELECT file_path, line_no, json_extract_string(line, '$.id') AS id,
         concat_ws(',',
           CASE WHEN json_extract_string(line, '$.country') IS NULL THEN 'country' END,
           CASE WHEN json_extract_string(line, '$.state') IS NULL THEN 'state' END,
           CASE WHEN json_extract_string(line, '$.city') IS NULL THEN 'city' END) AS missing
  FROM good
)
SELECT file_path, line_no, id, missing FROM m WHERE missing <> ''
