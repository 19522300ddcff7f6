SELECT
    CAST(changed_at AS DATE) AS change_day,
    source_system,
    count(*) AS deliveries,
    count(*) FILTER (NOT regexp_full_match(coalesce(email, ''), '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'))
        AS invalid_emails,
    count(*) FILTER (hire_date > '2026-01-01') AS future_hire_dates,
    count(*) FILTER (coalesce(trim(employee_id, ' '), '') = '') AS missing_ids,
    count(*) FILTER (coalesce(trim(salary, ' '), '') = '') AS missing_salaries
FROM employee_updates
GROUP BY ALL
