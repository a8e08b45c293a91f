-- Every run's date argument, whether it is valid, and the date its snapshot goes under.
SELECT run_id, execution_date,
       CASE WHEN execution_date IS NULL THEN CAST(timezone('UTC', started_at) AS DATE)
            WHEN regexp_full_match(execution_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(execution_date, '%Y-%m-%d') IS NOT NULL
             AND strftime(try_strptime(execution_date, '%Y-%m-%d'), '%Y-%m-%d') = execution_date
            THEN CAST(try_strptime(execution_date, '%Y-%m-%d') AS DATE) END AS resolved_date,
       execution_date IS NULL OR coalesce(
            regexp_full_match(execution_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_strptime(execution_date, '%Y-%m-%d') IS NOT NULL
            AND strftime(try_strptime(execution_date, '%Y-%m-%d'), '%Y-%m-%d') = execution_date, false) AS valid
FROM extract_runs
