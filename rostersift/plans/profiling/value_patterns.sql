SELECT
    column_name,
    regexp_replace(regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g')
        AS pattern,
    count(*) AS row_count,
    min(value) AS example
FROM employees_raw
    UNPIVOT (value FOR column_name IN (employee_id, manager_id, hire_date, birth_date, salary, state, zip_code))
GROUP BY ALL
