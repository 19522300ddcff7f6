WITH tenures AS (
    SELECT
        min(tenure_years) AS low,
        max(tenure_years) AS high,
        CAST(10 * sum(tenure_years) AS BIGINT) AS tenths,
        count(tenure_years) AS n
    FROM employees_stored
)
SELECT
    low AS min_tenure,
    high AS max_tenure,
    CAST(sign(tenths) * ((2 * abs(tenths) + n) // (2 * n)) * 0.1 AS DECIMAL(20, 1)) AS avg_tenure
FROM tenures
