WITH records AS (
    SELECT *
    FROM {{delivered_records}}
    QUALIFY row_number() OVER (
        PARTITION BY file_name, employee_id
        ORDER BY first_name, last_name, email, hire_date, job_title, department, salary,
            manager_id, address, city, state, zip_code, birth_date, status
    ) = 1
)
SELECT * EXCLUDE (raw), raw.file_name
FROM {{valid_records}}
QUALIFY raw.file_name = max(raw.file_name) OVER (PARTITION BY employee_id)
