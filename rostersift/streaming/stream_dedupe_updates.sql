SELECT DISTINCT * FROM employee_updates
