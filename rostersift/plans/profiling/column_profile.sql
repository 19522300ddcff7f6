WITH counted AS (SELECT column_name, value, count(*) AS n FROM {{raw_cells}} GROUP BY ALL)
SELECT
    field AS column_name,
    coalesce(max(n) FILTER (value IS NULL), 0) AS null_rows,
    count(value) AS distinct_values,
    CAST(min(length(value)) AS INTEGER) AS min_length,
    CAST(max(length(value)) AS INTEGER) AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM {{raw_field_order}} LEFT JOIN counted ON field = counted.column_name
GROUP BY field
