-- Per writer of the bronze area and top-level key of its good lines: lines with the key, with it as null, and without it.
WITH good AS (
  SELECT f.writer, l.line
  FROM bronze_lines l LEFT JOIN bronze_files f USING (file_path)
  WHERE CASE WHEN json_valid(l.line) THEN json_type(l.line) = 'OBJECT' ELSE false END
),
n AS (SELECT writer, COUNT(*) AS n_good FROM good GROUP BY writer),
kv AS (
  SELECT writer, k AS field, json_type(json_extract(line, '$."' || k || '"')) = 'NULL' AS is_null
  FROM good, unnest(json_keys(line)) AS t(k)
)
SELECT kv.writer, kv.field, COUNT(*) AS n_present, COUNT(*) FILTER (WHERE is_null) AS n_null,
       any_value(n.n_good) - COUNT(*) AS n_absent
FROM kv JOIN n ON kv.writer IS NOT DISTINCT FROM n.writer
GROUP BY kv.writer, kv.field
