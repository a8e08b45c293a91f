-- One row per record of every well-formed, non-empty status-200 page, whatever its run's outcome.
WITH p AS (
  SELECT DISTINCT ON (run_id, page) run_id, page, status, body FROM api_pages
),
ok AS (
  SELECT run_id, page, body FROM p WHERE status = 200 AND CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
),
elements AS (
  SELECT run_id, page, CAST(i AS INTEGER) AS pos, json_extract(body, '$[' || i || ']') AS rec
  FROM ok, LATERAL (SELECT unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i)
)
SELECT run_id, page, pos,
       json_extract_string(rec, '$.id') AS id,
       json_extract_string(rec, '$.name') AS name,
       json_extract_string(rec, '$.brewery_type') AS brewery_type,
       json_extract_string(rec, '$.address_1') AS address_1,
       json_extract_string(rec, '$.address_2') AS address_2,
       json_extract_string(rec, '$.address_3') AS address_3,
       json_extract_string(rec, '$.city') AS city,
       json_extract_string(rec, '$.state_province') AS state_province,
       json_extract_string(rec, '$.postal_code') AS postal_code,
       json_extract_string(rec, '$.country') AS country,
       json_extract_string(rec, '$.longitude') AS longitude,
       json_extract_string(rec, '$.latitude') AS latitude,
       json_extract_string(rec, '$.phone') AS phone,
       json_extract_string(rec, '$.website_url') AS website_url,
       json_extract_string(rec, '$.state') AS state,
       json_extract_string(rec, '$.street') AS street
FROM elements
