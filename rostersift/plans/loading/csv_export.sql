SELECT
    employee_id,
    nullif(COLUMNS(['first_name', 'last_name', 'full_name', 'email', 'email_domain']), '') AS "\0",
    hire_date,
    nullif(COLUMNS(['job_title', 'department']), '') AS "\0",
    salary,
    nullif(salary_band, '') AS salary_band,
    manager_id,
    nullif(COLUMNS(['address', 'city', 'state', 'zip_code']), '') AS "\0",
    birth_date,
    age,
    tenure_years,
    nullif(status, '') AS status
FROM employees_stored
