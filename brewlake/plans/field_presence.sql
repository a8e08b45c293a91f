-- Per top-level key of the good bronze lines: lines that have it, have it as null, and lack it.
WITH good AS (
  SELECT line FROM bronze_lines
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
n AS (SELECT COUNT(*) AS n_good FROM good),
kv AS (
  SELECT k AS field, json_type(json_extract(line, '$."' || k || '"')) = 'NULL' AS is_null
  FROM good, unnest(json_keys(line)) AS t(k)
)
SELECT field, COUNT(*) AS n_present, COUNT(*) FILTER (WHERE is_null) AS n_null,
       (SELECT n_good FROM n) - COUNT(*) AS n_absent
FROM kv GROUP BY field
