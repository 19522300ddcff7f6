-- The survivor of each id, cleaned, with the reason why it is dropped, if it is.
WITH records AS {{dedupe_by_key}}
SELECT
    *,
    CASE
        WHEN raw.hire_date > '2026-01-01' THEN 'future_hire_date'
        WHEN employee_id IS NULL THEN 'bad_employee_id'
        WHEN first_name IS NULL THEN 'bad_first_name'
        WHEN last_name IS NULL THEN 'bad_last_name'
        WHEN hire_date IS NULL THEN 'bad_hire_date'
        WHEN email IS NULL THEN 'bad_email'
    END AS reason
FROM {{cleaned_records}}
