WITH ages AS (SELECT min(age) AS low, max(age) AS high, sum(age) AS total, count(age) AS n FROM employees_stored)
SELECT
    low AS min_age,
    high AS max_age,
    CAST(CAST(sign(total) * ((20 * abs(total) + n) // (2 * n)) AS BIGINT) * 0.1 AS DECIMAL(20, 1)) AS avg_age
FROM ages
