SELECT *
FROM {{conform_schema}}
WHERE COLUMNS(['employee_id', 'first_name', 'last_name', 'hire_date', 'email']) IS NOT NULL
