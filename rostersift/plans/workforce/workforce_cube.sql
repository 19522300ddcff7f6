WITH totals AS (
    SELECT
        CAST(grouping(department, status, salary_band) AS INTEGER) AS level,
        department,
        status,
        salary_band,
        count(*) AS headcount,
        CAST(sum(salary) AS DECIMAL(20, 2)) AS payroll,
        CAST(10 * sum(age) AS BIGINT) AS age_tenths,
        count(age) AS ages,
        CAST(10 * sum(tenure_years) AS BIGINT) AS tenure_tenths,
        count(tenure_years) AS tenures
    FROM employees_stored
    GROUP BY CUBE (department, status, salary_band)
    HAVING count(*) > 0
)
SELECT
    level, department, status, salary_band, headcount, payroll,
    CAST(sign(age_tenths) * ((2 * abs(age_tenths) + ages) // (2 * ages)) * 0.1 AS DECIMAL(11, 1)) AS avg_age,
    CAST(sign(tenure_tenths) * ((2 * abs(tenure_tenths) + tenures) // (2 * tenures)) * 0.1 AS DECIMAL(3, 1))
        AS avg_tenure
FROM totals
