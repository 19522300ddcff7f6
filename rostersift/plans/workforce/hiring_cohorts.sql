WITH cohorts AS (
    SELECT
        department,
        CAST(year(hire_date) AS INTEGER) AS hire_year,
        count(*) AS hires,
        count(*) FILTER (status = 'Active') AS still_active
    FROM employees_stored
    WHERE hire_date <= DATE '2026-01-01'
    GROUP BY ALL
)
SELECT
    *,
    CAST((2000 * still_active + hires) // (2 * hires) * 0.1 AS DECIMAL(4, 1)) AS active_pct,
    CAST(sum(hires) OVER (PARTITION BY department ORDER BY hire_year) AS BIGINT) AS hires_to_date
FROM cohorts
