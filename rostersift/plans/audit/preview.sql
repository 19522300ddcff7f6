SELECT employee_id, full_name, email, department, salary, salary_band, age, tenure_years, status
FROM employees_stored
ORDER BY ALL NULLS LAST
LIMIT 5
