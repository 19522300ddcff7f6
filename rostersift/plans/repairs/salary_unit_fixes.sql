WITH readings AS (
    SELECT
        *,
        unnest(['hourly', 'thousands', 'weekly', 'monthly', 'extra_zero', 'cents']) AS unit,
        TRY_CAST(salary * unnest([2080, 1000, 52, 12, 0.1, 0.01]) AS DECIMAL(10, 2)) AS suggested_salary
    FROM {{salary_outliers}}
)
SELECT employee_id, job, salary, unit, suggested_salary
FROM readings
WHERE suggested_salary > 0 AND suggested_salary BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
QUALIFY rank() OVER (PARTITION BY job, salary ORDER BY abs(2 * suggested_salary - q1 - q3), unit) = 1
