WITH cells AS (
    SELECT *
    FROM (SELECT row_number() OVER () AS record, * FROM employees_raw)
        UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (record))))
), patterns AS (
    SELECT
        coalesce(string_agg(field, ',' ORDER BY place) FILTER (coalesce(trim(value, ' '), '') = ''), '')
            AS missing_fields,
        count(*) OVER () AS total
    FROM cells JOIN {{raw_field_order}} USING (field)
    GROUP BY record
)
SELECT
    missing_fields,
    count(*) AS row_count,
    CAST((2000 * count(*) + total) // (2 * total) * 0.1 AS DECIMAL(4, 1)) AS pct
FROM patterns
GROUP BY missing_fields, total
