SELECT
    count(*) AS total_rows,
    count(DISTINCT employee_id) AS unique_ids,
    count(*) - count(DISTINCT employee_id) AS duplicates,
    count(*) FILTER (hire_date > '2026-01-01') AS future_hire_dates,
    count(*) FILTER (salary = '') AS missing_salaries,
    count(*) FILTER (salary LIKE '%$%') AS currency_salaries,
    count(*) FILTER (address = '') AS missing_addresses,
    count(*) FILTER (NOT regexp_matches(email, '@[^@]*\.[^@]*\z')) AS invalid_emails
FROM (SELECT coalesce(COLUMNS(*), '') AS "\0" FROM employees_raw)
