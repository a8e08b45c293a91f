-- The two newest non-empty snapshots of the replayed gold history compared per (brewery_type, state).
WITH p AS (
  SELECT DISTINCT ON (run_id, page) run_id, page, status, body FROM api_pages
),
f AS (
  SELECT run_id, page, status,
         coalesce(status = 200 AND regexp_full_match(body, '[ \t\r\n]*(\[[ \t\r\n]*\]|\{[ \t\r\n]*\}|null)[ \t\r\n]*'), false) AS is_end,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
  FROM p
),
r AS (
  SELECT run_id, min(page) FILTER (WHERE is_end) AS end_page, max(page) AS max_page FROM f GROUP BY run_id
),
numbers AS (
  SELECT r.run_id, r.end_page, g.page
  FROM r, LATERAL (SELECT unnest(range(1, coalesce(r.end_page, r.max_page + 1))) AS page) g
),
checked AS (
  SELECT n.run_id, n.page, f.status,
         (f.page IS NULL OR f.status <> 200 OR f.n IS NULL) AS is_bad
  FROM numbers n LEFT JOIN f ON f.run_id = n.run_id AND f.page = n.page
),
first_bad AS (
  SELECT run_id, min(page) AS failed_page, arg_min(status, page) AS failed_status
  FROM checked WHERE is_bad GROUP BY run_id
),
sizes AS (
  SELECT n.run_id, COUNT(*) AS n_pages, SUM(f.n) AS n_records
  FROM numbers n JOIN f ON f.run_id = n.run_id AND f.page = n.page
  WHERE n.end_page IS NOT NULL GROUP BY n.run_id
),
outcomes AS (
SELECT r.run_id,
       CASE WHEN b.failed_page IS NOT NULL THEN 'failed' WHEN r.end_page IS NULL THEN 'unfinished' ELSE 'complete' END AS outcome,
       r.end_page, b.failed_page, CAST(b.failed_status AS INTEGER) AS failed_status,
       CASE WHEN b.failed_page IS NULL AND r.end_page IS NOT NULL THEN coalesce(s.n_pages, 0) ELSE 0 END AS n_pages,
       CASE WHEN b.failed_page IS NULL AND r.end_page IS NOT NULL THEN coalesce(s.n_records, 0) ELSE 0 END AS n_records
FROM r LEFT JOIN first_bad b USING (run_id) LEFT JOIN sizes s USING (run_id)
),
page_texts AS (
  SELECT p.run_id, json_extract(p.body, '$[' || i || ']')::VARCHAR AS line
  FROM p JOIN outcomes o USING (run_id),
       LATERAL (SELECT unnest(range(CAST(json_array_length(p.body) AS BIGINT))) AS i)
  WHERE o.outcome = 'complete' AND p.page < o.end_page
),
file_texts AS (
  SELECT f.run_id, l.line
  FROM bronze_lines l JOIN bronze_files f USING (file_path)
  WHERE f.run_id IS NOT NULL AND f.run_id NOT IN (SELECT run_id FROM api_pages)
    AND NOT regexp_full_match(l.line, '[ \t\r\n]*')
),
texts AS (
  SELECT run_id, line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS good FROM (SELECT * FROM page_texts UNION ALL SELECT * FROM file_texts)
),
bronze AS (
  SELECT DISTINCT run_id,
         CASE WHEN good THEN json_extract_string(line, '$.id') END AS id,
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
         CASE WHEN NOT good THEN line END AS corrupt
  FROM texts
),
dated AS (
  SELECT run_id, started_at,
         CASE WHEN execution_date IS NULL THEN CAST(timezone('UTC', started_at) AS DATE)
              WHEN regexp_full_match(execution_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND strftime(try_strptime(execution_date, '%Y-%m-%d'), '%Y-%m-%d') = execution_date
              THEN CAST(try_strptime(execution_date, '%Y-%m-%d') AS DATE) END AS execution_date
  FROM extract_runs
  WHERE run_id NOT IN (SELECT run_id FROM outcomes WHERE outcome <> 'complete')
),
winners AS (
  SELECT execution_date, arg_max(run_id, (started_at, run_id)) AS run_id
  FROM dated WHERE execution_date IS NOT NULL GROUP BY execution_date
),
replayed AS (
  SELECT w.execution_date, b.brewery_type, NULLIF(b.state, '') AS state, COUNT(*) AS brewery_count
  FROM bronze b JOIN winners w USING (run_id)
  WHERE b.country IS NOT NULL AND b.state IS NOT NULL AND b.city IS NOT NULL
  GROUP BY w.execution_date, b.brewery_type, NULLIF(b.state, '')
),
d2 AS (SELECT max(execution_date) AS d FROM replayed),
d1 AS (SELECT max(execution_date) AS d FROM replayed WHERE execution_date < (SELECT d FROM d2)),
after AS (SELECT brewery_type, state, brewery_count FROM replayed WHERE execution_date = (SELECT d FROM d2)),
before AS (SELECT brewery_type, state, brewery_count FROM replayed WHERE execution_date = (SELECT d FROM d1))
SELECT coalesce(a.brewery_type, b.brewery_type) AS brewery_type,
       CASE WHEN a.brewery_count IS NULL THEN b.state ELSE a.state END AS state,
       coalesce(b.brewery_count, 0) AS count_before,
       coalesce(a.brewery_count, 0) AS count_after,
       coalesce(a.brewery_count, 0) - coalesce(b.brewery_count, 0) AS change
FROM after a FULL OUTER JOIN before b
  ON a.brewery_type IS NOT DISTINCT FROM b.brewery_type AND a.state IS NOT DISTINCT FROM b.state
