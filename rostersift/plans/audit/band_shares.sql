-- The size and share of each band in a table named banded.
SELECT
    salary_band,
    count(*) AS employees,
    CAST((2000 * count(*) + total) // (2 * total) * 0.1 AS DECIMAL(4, 1)) AS pct
FROM (SELECT coalesce(salary_band, 'NULL') AS salary_band, count(*) OVER () AS total FROM banded)
GROUP BY salary_band, total
