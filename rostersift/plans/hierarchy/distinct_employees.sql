-- One row per stored id, with its manager, its pay and whether it is active.
SELECT
    employee_id,
    min(manager_id) AS manager_id,
    max(salary) AS salary,
    count(*) FILTER (status = 'Active') > 0 AS active
FROM employees_stored
WHERE employee_id IS NOT NULL
GROUP BY employee_id
