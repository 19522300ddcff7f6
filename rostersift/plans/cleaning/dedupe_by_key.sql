SELECT *
FROM employees_raw
QUALIFY row_number() OVER (
    PARTITION BY employee_id
    ORDER BY first_name, last_name, email, hire_date, job_title, department, salary,
        manager_id, address, city, state, zip_code, birth_date, status
) = 1
