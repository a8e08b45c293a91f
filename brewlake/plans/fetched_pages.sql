-- Pages of each complete run from 1 to its ending page, with their record counts (0 for the end).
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
)
SELECT p.run_id, p.page, p.status, p.body,
       CAST(CASE WHEN p.page = o.end_page THEN 0 ELSE json_array_length(p.body) END AS INTEGER) AS n_records
FROM p JOIN outcomes o USING (run_id)
WHERE o.outcome = 'complete' AND p.page <= o.end_page
