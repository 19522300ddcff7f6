WITH flagged AS (
    SELECT
        manager_id,
        email IS NULL AS bad_email,
        salary IS NULL AS bad_salary,
        hire_date IS NULL OR hire_date > DATE '2026-01-01' AS bad_hire_date,
        coalesce(trim(address, ' '), '') = '' AS missing_address,
        NOT (bad_email OR bad_salary OR bad_hire_date OR missing_address) AS flawless
    FROM {{cleaned_extract_rows}}
)
SELECT
    manager_id,
    count(*) AS row_count,
    count(*) FILTER (bad_email) AS bad_emails,
    count(*) FILTER (bad_salary) AS bad_salaries,
    count(*) FILTER (bad_hire_date) AS bad_hire_dates,
    count(*) FILTER (missing_address) AS missing_addresses,
    CAST((2000 * count(*) FILTER (flawless) + count(*)) // (2 * count(*)) * 0.1 AS DECIMAL(4, 1)) AS flawless_pct
FROM flagged
GROUP BY manager_id
