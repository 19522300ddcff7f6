WITH clean AS {{clean_employees}},
judged AS (
    SELECT
        employee_id,
        manager_id,
        CASE
            WHEN manager_id = employee_id THEN 'self'
            WHEN manager_id IN (SELECT employee_id FROM clean WHERE status <> 'Terminated') THEN NULL
            WHEN manager_id IN (SELECT employee_id FROM clean) THEN 'terminated'
            WHEN manager_id IN (SELECT employee_id FROM {{cleaned_extract_rows}}) THEN 'rejected'
            ELSE 'unknown'
        END AS problem
    FROM clean
    WHERE manager_id IS NOT NULL
)
SELECT * FROM judged WHERE problem IS NOT NULL
