WITH counts AS (
    SELECT
        count(*) AS total_rows,
        count(*) - count(DISTINCT employee_id) AS repeated_ids,
        count(*) - count(DISTINCT email) AS repeated_emails,
        count(*) - count(employee_id || first_name || last_name || full_name || email || hire_date) AS required_nulls,
        count(*) FILTER (hire_date > DATE '2026-01-01') AS future_hire_dates,
        count(*) FILTER (age < 22 OR age > 65) AS age_range
    FROM {{clean_employees}}
), checks AS (
    SELECT check_name, failures, total_rows, total_rows > 0 AND 20 * failures <= total_rows AS passed
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME check_name VALUE failures)
)
SELECT *, bool_and(passed) OVER () AS published FROM checks
