-- Silver rows per (brewery_type, state) over the whole bronze area.
WITH silver AS (
WITH good AS (
  SELECT line FROM bronze_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
rec AS (
  SELECT DISTINCT
    json_extract_string(line, '$.id') AS id,
    json_extract_string(line, '$.name') AS name,
    json_extract_string(line, '$.brewery_type') AS brewery_type,
    json_extract_string(line, '$.address_1') AS address_1,
    json_extract_string(line, '$.address_2') AS address_2,
    json_extract_string(line, '$.address_3') AS address_3,
    json_extract_string(line, '$.city') AS city,
    json_extract_string(line, '$.state_province') AS state_province,
    json_extract_string(line, '$.postal_code') AS postal_code,
    json_extract_string(line, '$.country') AS country,
    json_extract_string(line, '$.longitude') AS longitude,
    json_extract_string(line, '$.latitude') AS latitude,
    json_extract_string(line, '$.phone') AS phone,
    json_extract_string(line, '$.website_url') AS website_url,
    json_extract_string(line, '$.state') AS state,
    json_extract_string(line, '$.street') AS street,
    json_extract_string(line, '$.updated_at') AS updated_at,
    CAST(json_extract(line, '$.tags') AS VARCHAR) AS tags_json
  FROM good
)
SELECT * REPLACE (NULLIF(country, '') AS country, NULLIF(state, '') AS state, NULLIF(city, '') AS city)
FROM rec
WHERE country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL

)
SELECT brewery_type, state, COUNT(*) AS brewery_count FROM silver GROUP BY brewery_type, state
