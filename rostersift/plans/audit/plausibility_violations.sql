WITH tested AS (
    SELECT
        employee_id, birth_date, hire_date, salary,
        floor((DATE '2026-01-01' - birth_date) / 365.25) NOT BETWEEN 22 AND 65 AS age_range,
        hire_date > DATE '2026-01-01' AS future_hire,
        hire_date < birth_date AS hired_before_birth,
        salary <= 0 AS salary_not_positive
    FROM employees_stored
)
SELECT employee_id, rule, birth_date, hire_date, salary
FROM tested UNPIVOT (broken FOR rule IN (age_range, future_hire, hired_before_birth, salary_not_positive))
WHERE broken
