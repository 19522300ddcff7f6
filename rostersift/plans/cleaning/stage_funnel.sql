WITH counts AS (
    SELECT
        (SELECT count(*) FROM employees_raw) AS raw_rows,
        count(*) AS unique_rows,
        count(*) FILTER (reason IS DISTINCT FROM 'future_hire_date') AS hired_rows,
        count(*) FILTER (reason IS NULL) AS clean_rows
    FROM {{screened_survivors}}
)
SELECT 1 AS step, 'duplicate_id' AS stage, raw_rows - unique_rows AS removed, unique_rows AS remaining FROM counts
UNION ALL
SELECT 2, 'future_hire_date', unique_rows - hired_rows, hired_rows FROM counts
UNION ALL
SELECT 3, 'missing_required', hired_rows - clean_rows, clean_rows FROM counts
