SELECT department, status, count(*) AS row_count, CAST(sum(salary) AS DECIMAL(20, 2)) AS payroll
FROM employees_stored
GROUP BY ALL
