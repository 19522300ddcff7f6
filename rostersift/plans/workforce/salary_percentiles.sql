WITH departments AS (
    SELECT department, count(*) AS n, list(salary ORDER BY salary) AS pay
    FROM employees_stored
    WHERE salary IS NOT NULL
    GROUP BY department
)
SELECT
    department,
    n AS salaries,
    pay[(10 * n + 99) // 100] AS p10,
    pay[(25 * n + 99) // 100] AS p25,
    pay[(50 * n + 99) // 100] AS p50,
    pay[(75 * n + 99) // 100] AS p75,
    pay[(90 * n + 99) // 100] AS p90
FROM departments
