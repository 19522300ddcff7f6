WITH records AS (
    SELECT * FROM employee_updates
), winners AS (
    SELECT *
    FROM {{valid_records}}
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY raw.changed_at DESC, raw.update_id DESC) = 1
), effective AS (
    SELECT *
    FROM winners
    WHERE NOT EXISTS (
        FROM employees_stored AS stored
        WHERE stored.employee_id = winners.employee_id AND stored.updated_at > winners.raw.changed_at
    )
)
SELECT * FROM employees_stored ANTI JOIN effective USING (employee_id)
UNION ALL
SELECT
    * EXCLUDE (raw),
    (
        SELECT CASE count(*) WHEN 0 THEN TIMESTAMP '2026-01-01' ELSE min(created_at) END
        FROM employees_stored AS stored
        WHERE stored.employee_id = effective.employee_id
    ),
    raw.changed_at
FROM effective
