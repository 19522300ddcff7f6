SELECT column_name, value, count(*) AS occurrences
FROM (SELECT CAST(employee_id AS VARCHAR) AS employee_id, email FROM employees_stored)
    UNPIVOT (value FOR column_name IN (employee_id, email))
GROUP BY ALL
HAVING count(*) > 1
