WITH traced AS (
    SELECT file_name, min(file_name) OVER (PARTITION BY line_text) AS origin
    FROM employee_csv_lines
    WHERE trim(line_text, ' ') <> ''
        AND lower(translate(line_text, '"' || chr(65279), ''))
            <> (SELECT string_agg(field, ',' ORDER BY place) FROM {{raw_field_order}})
), origins AS (
    SELECT file_name, origin, count(*) AS lines FROM traced GROUP BY ALL
)
SELECT
    file_name,
    CAST(sum(lines) AS BIGINT) AS records,
    CAST(coalesce(sum(lines) FILTER (origin < file_name), 0) AS BIGINT) AS repeated_records,
    CAST((2000 * repeated_records + records) // (2 * records) * 0.1 AS DECIMAL(4, 1)) AS repeated_pct,
    first(origin ORDER BY lines DESC, origin) FILTER (origin < file_name) AS mainly_from
FROM origins
GROUP BY file_name
