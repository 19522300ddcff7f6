WITH cells AS (
    SELECT *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM employees_stored)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), rules (column_name, rule, width) AS (
    SELECT unnest(['employee_id', 'first_name', 'last_name', 'full_name', 'email', 'hire_date']), 'not_null', NULL
    UNION ALL SELECT unnest(['full_name', 'email', 'job_title']), 'max_length', 100
    UNION ALL SELECT unnest(['first_name', 'last_name', 'email_domain', 'department', 'city']), 'max_length', 50
    UNION ALL SELECT unnest(['salary_band', 'status']), 'max_length', 20
    UNION ALL SELECT 'zip_code', 'max_length', 10
    UNION ALL SELECT 'state', 'max_length', 2
)
SELECT
    rules.column_name,
    rule,
    count(cells.column_name) FILTER (CASE rule WHEN 'not_null' THEN value IS NULL ELSE length(value) > width END)
        AS violations
FROM rules LEFT JOIN cells ON cells.column_name = rules.column_name
GROUP BY rules.column_name, rule
