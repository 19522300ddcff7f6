WITH numbered AS (
    SELECT
        raw,
        reason,
        employee_id,
        coalesce(employee_id, TRY_CAST(regexp_extract(raw.employee_id, '^\s*(E-)?(\d+)(\.0+)?\s*$', 2) AS BIGINT))
            AS number
    FROM {{screened_survivors}}
), offered AS (
    SELECT
        raw.*,
        reason,
        CASE WHEN numbered.employee_id IS NULL AND count(*) OVER (PARTITION BY number) = 1 THEN number END AS new_id,
        repaired_email AS new_email,
        recovered_date AS new_day
    FROM numbered
    LEFT JOIN {{repair_emails}} AS emails ON raw_email = raw.email
    LEFT JOIN {{recover_dates}} AS days ON column_name = 'hire_date' AND raw_value = raw.hire_date
), records AS (
    SELECT
        * EXCLUDE (new_id, new_email, new_day) REPLACE (
            coalesce(CAST(new_id AS VARCHAR), employee_id) AS employee_id,
            coalesce(new_email, email) AS email,
            coalesce(CAST(new_day AS VARCHAR), hire_date) AS hire_date
        ),
        concat_ws(
            ',',
            CASE WHEN new_id IS NOT NULL THEN 'employee_id' END,
            CASE WHEN new_email IS NOT NULL THEN 'email' END,
            CASE WHEN new_day IS NOT NULL THEN 'hire_date' END
        ) AS repaired_fields
    FROM offered
    WHERE reason IS NOT NULL
), repaired AS {{valid_records}},
claims AS (
    SELECT employee_id, email FROM repaired UNION ALL SELECT employee_id, email FROM {{clean_employees}}
)
SELECT
    raw.*,
    CASE
        WHEN employee_id IN (SELECT employee_id FROM claims GROUP BY ALL HAVING count(*) > 1) THEN 'employee_id'
        WHEN email IN (SELECT email FROM claims GROUP BY ALL HAVING count(*) > 1) THEN 'email'
    END AS clash
FROM repaired
