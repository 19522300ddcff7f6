WITH measured AS (
    SELECT
        employee_id,
        email,
        coalesce(
            greatest(length(full_name), length(email), length(job_title)) > 100
            OR greatest(length(first_name), length(last_name), length(email_domain)) > 50
            OR greatest(length(department), length(city)) > 50
            OR length(zip_code) > 10
            OR length(state) > 2,
            false
        ) AS too_long
    FROM {{clean_employees}}
), keyed AS (
    SELECT *, count(*) FILTER (NOT too_long) OVER (PARTITION BY employee_id) > 1 AS id_clash FROM measured
)
SELECT
    employee_id,
    email,
    CASE
        WHEN too_long THEN 'too_long'
        WHEN id_clash THEN 'duplicate_id'
        WHEN count(*) FILTER (NOT too_long AND NOT id_clash) OVER (PARTITION BY email) > 1 THEN 'duplicate_email'
        ELSE 'loaded'
    END AS outcome
FROM keyed
