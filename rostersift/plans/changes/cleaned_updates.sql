-- Each distinct update that has a readable id, with the field rules applied.
WITH records AS (SELECT DISTINCT * FROM employee_updates)
SELECT *, raw.update_id, raw.changed_at, raw.received_at FROM {{cleaned_records}} WHERE employee_id IS NOT NULL
