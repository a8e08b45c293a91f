-- Extract files that landed after some file of a later run, by direct comparison of every pair of runs.
WITH owned AS (
  SELECT f.file_path, f.run_id, f.landed_at, r.started_at
  FROM bronze_files f JOIN extract_runs r ON f.run_id = r.run_id
)
SELECT a.file_path, a.run_id, a.landed_at
FROM owned a
WHERE EXISTS (
  SELECT 1 FROM owned b
  WHERE (b.started_at > a.started_at OR (b.started_at = a.started_at AND b.run_id > a.run_id))
    AND b.landed_at < a.landed_at
)
