WITH cells (employee_id, column_name, old_value, new_value) AS (
    SELECT employee_id, 'full_name', full_name, concat_ws(' ', first_name, last_name) FROM employees_stored
    UNION ALL
    SELECT employee_id, 'email_domain', email_domain, string_split(email, '@')[2] FROM employees_stored
    UNION ALL
    SELECT employee_id, 'salary_band', salary_band,
        CASE WHEN salary > 80000 THEN 'Senior' WHEN salary >= 50000 THEN 'Mid' WHEN salary < 50000 THEN 'Junior' END
    FROM employees_stored
    UNION ALL
    SELECT employee_id, 'age', age::VARCHAR, floor((DATE '2026-01-01' - birth_date) / 365.25)::INTEGER::VARCHAR
    FROM employees_stored
    UNION ALL
    SELECT employee_id, 'tenure_years', tenure_years::VARCHAR,
        TRY_CAST(round((DATE '2026-01-01' - hire_date) / 365.25, 1) AS DECIMAL(3, 1))::VARCHAR
    FROM employees_stored
)
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value
