SELECT
    update_id,
    employee_id,
    changed_at,
    lag(salary) OVER (PARTITION BY employee_id ORDER BY changed_at, update_id) AS previous_salary,
    salary
FROM {{cleaned_updates}}
WHERE salary > 0
QUALIFY abs(salary - previous_salary) > 0.2 * previous_salary
