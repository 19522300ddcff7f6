SELECT department, count(*) AS employees FROM employees_stored GROUP BY ALL
