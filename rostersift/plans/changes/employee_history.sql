WITH states AS (
    SELECT employee_id, changed_at, struct_pack(department, job_title, salary, manager_id, status) AS held
    FROM {{cleaned_updates}}
    QUALIFY update_id = max(update_id) OVER (PARTITION BY employee_id, changed_at)
), openings AS (
    SELECT * FROM states QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY employee_id ORDER BY changed_at)
)
SELECT
    employee_id,
    CAST(row_number() OVER in_time AS INTEGER) AS version,
    held.*,
    changed_at AS valid_from,
    lead(changed_at) OVER in_time AS valid_to
FROM openings
WINDOW in_time AS (PARTITION BY employee_id ORDER BY changed_at)
