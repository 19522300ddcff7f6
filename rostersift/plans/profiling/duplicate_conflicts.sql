WITH repeated AS (
    SELECT
        employee_id,
        count(*) AS row_count,
        count(DISTINCT employees_raw) AS versions,
        count(DISTINCT [COLUMNS(* EXCLUDE (employee_id))]) > 1 AS "\0"
    FROM employees_raw
    WHERE employee_id IS NOT NULL
    GROUP BY employee_id
    HAVING count(*) > 1
)
SELECT
    employee_id,
    row_count,
    versions,
    coalesce(string_agg(field, ',' ORDER BY place) FILTER (differs), '') AS differing_fields
FROM (UNPIVOT repeated ON COLUMNS(* EXCLUDE (employee_id, row_count, versions)) INTO NAME field VALUE differs)
    JOIN {{raw_field_order}} USING (field)
GROUP BY ALL
