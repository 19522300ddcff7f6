SELECT
    count(*) AS rows_checked,
    count(*) FILTER (NOT regexp_full_match(coalesce(email, ''), '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'))
        AS invalid_emails
FROM {{dedupe_by_key}}
WHERE coalesce(hire_date, '') <= '2026-01-01'
