WITH cleaned AS {{cleaned_extract_rows}},
cells (raw_employee_id, column_name, raw_value, clean_value) AS (
    SELECT raw.employee_id, 'first_name', raw.first_name, first_name FROM cleaned
    UNION ALL SELECT raw.employee_id, 'last_name', raw.last_name, last_name FROM cleaned
    UNION ALL SELECT raw.employee_id, 'email', raw.email, email FROM cleaned
    UNION ALL SELECT raw.employee_id, 'department', raw.department, department FROM cleaned
    UNION ALL SELECT raw.employee_id, 'status', raw.status, status FROM cleaned
    UNION ALL SELECT raw.employee_id, 'employee_id', raw.employee_id, NULL FROM cleaned WHERE employee_id IS NULL
    UNION ALL SELECT raw.employee_id, 'manager_id', raw.manager_id, NULL FROM cleaned WHERE manager_id IS NULL
    UNION ALL SELECT raw.employee_id, 'salary', raw.salary, NULL FROM cleaned WHERE salary IS NULL
    UNION ALL SELECT raw.employee_id, 'hire_date', raw.hire_date, NULL FROM cleaned WHERE hire_date IS NULL
    UNION ALL SELECT raw.employee_id, 'birth_date', raw.birth_date, NULL FROM cleaned WHERE birth_date IS NULL
)
SELECT
    *,
    CASE
        WHEN clean_value IS NULL THEN 'nulled'
        WHEN column_name = 'status' AND lower(raw_value) IS DISTINCT FROM lower(clean_value) THEN 'defaulted'
        ELSE 'rewritten'
    END AS change
FROM cells
WHERE raw_value IS DISTINCT FROM clean_value
