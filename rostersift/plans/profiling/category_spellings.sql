WITH cleaned AS {{cleaned_extract_rows}},
cells (column_name, raw_value, clean_value, defaulted) AS (
    SELECT 'status', raw.status, status, lower(raw.status) IS DISTINCT FROM lower(status) FROM cleaned
    UNION ALL
    SELECT 'department', raw.department, department, false FROM cleaned
)
SELECT *, count(*) AS row_count FROM cells GROUP BY ALL
