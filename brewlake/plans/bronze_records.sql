-- Every non-blank bronze line as a row: a record's fields, or NULL fields and the line as the corrupt record.
WITH t AS (
  SELECT line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS good FROM bronze_lines
  WHERE NOT regexp_full_match(line, '[ \t\r\n]*')
)
SELECT CASE WHEN good THEN json_extract_string(line, '$.id') END AS id,
       CASE WHEN good THEN json_extract_string(line, '$.name') END AS name,
       CASE WHEN good THEN json_extract_string(line, '$.brewery_type') END AS brewery_type,
       CASE WHEN good THEN json_extract_string(line, '$.address_1') END AS address_1,
       CASE WHEN good THEN json_extract_string(line, '$.address_2') END AS address_2,
       CASE WHEN good THEN json_extract_string(line, '$.address_3') END AS address_3,
       CASE WHEN good THEN json_extract_string(line, '$.city') END AS city,
       CASE WHEN good THEN json_extract_string(line, '$.state_province') END AS state_province,
       CASE WHEN good THEN json_extract_string(line, '$.postal_code') END AS postal_code,
       CASE WHEN good THEN json_extract_string(line, '$.country') END AS country,
       CASE WHEN good THEN json_extract_string(line, '$.longitude') END AS longitude,
       CASE WHEN good THEN json_extract_string(line, '$.latitude') END AS latitude,
       CASE WHEN good THEN json_extract_string(line, '$.phone') END AS phone,
       CASE WHEN good THEN json_extract_string(line, '$.website_url') END AS website_url,
       CASE WHEN good THEN json_extract_string(line, '$.state') END AS state,
       CASE WHEN good THEN json_extract_string(line, '$.street') END AS street,
       CASE WHEN good THEN json_extract_string(line, '$.updated_at') END AS updated_at,
       CASE WHEN good THEN CAST(json_extract(line, '$.tags') AS VARCHAR) END AS tags_json,
       CASE WHEN NOT good THEN line END AS _corrupt_record
FROM t
