WITH cells AS (
    SELECT 'raw' AS stage, * FROM {{raw_cells}}
    UNION ALL
    SELECT 'cleaned', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {{clean_employees}})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    stage,
    column_name,
    count(*) FILTER (coalesce(trim(value, ' '), '') = '') AS missing,
    count(*) AS total_rows,
    CAST((2000 * missing + total_rows) // (2 * total_rows) * 0.1 AS DECIMAL(4, 1)) AS pct
FROM cells
GROUP BY stage, column_name
HAVING missing > 0
