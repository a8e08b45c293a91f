-- Per record id of the good bronze lines: lines, distinct versions and files.
WITH good AS (
  SELECT file_path, line FROM bronze_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
v AS (
  SELECT json_extract_string(line, '$.id') AS id, file_path,
         row(json_extract_string(line, '$.name'), json_extract_string(line, '$.brewery_type'),
             json_extract_string(line, '$.address_1'), json_extract_string(line, '$.address_2'),
             json_extract_string(line, '$.address_3'), json_extract_string(line, '$.city'),
             json_extract_string(line, '$.state_province'), json_extract_string(line, '$.postal_code'),
             json_extract_string(line, '$.country'), json_extract_string(line, '$.longitude'),
             json_extract_string(line, '$.latitude'), json_extract_string(line, '$.phone'),
             json_extract_string(line, '$.website_url'), json_extract_string(line, '$.state'),
             json_extract_string(line, '$.street'), json_extract_string(line, '$.updated_at'),
             CAST(json_extract(line, '$.tags') AS VARCHAR)) AS version
  FROM good
)
SELECT id, COUNT(*) AS n_lines, COUNT(DISTINCT version) AS n_versions, COUNT(DISTINCT file_path) AS n_files
FROM v WHERE id IS NOT NULL GROUP BY id
