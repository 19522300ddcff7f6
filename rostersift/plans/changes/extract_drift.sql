WITH sides AS (
    SELECT false AS is_new, department, status, salary_band, state, email_domain FROM {{prior_clean_employees}}
    UNION ALL
    SELECT true, department, status, salary_band, state, email_domain FROM {{clean_employees}}
), counted AS (
    SELECT column_name, value, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
    FROM sides UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_new))))
    GROUP BY ALL
), shares AS (
    SELECT
        *,
        (old_rows + 1) / sum(old_rows + 1) OVER (PARTITION BY column_name) AS old_share,
        (new_rows + 1) / sum(new_rows + 1) OVER (PARTITION BY column_name) AS new_share
    FROM counted
)
SELECT
    column_name,
    count(old_rows) AS categories,
    count(*) FILTER (old_rows = 0) AS new_categories,
    count(*) FILTER (new_rows = 0) AS lost_categories,
    coalesce(sum((new_share - old_share) * ln(new_share / old_share)), 0) AS psi
FROM unnest(['department', 'status', 'salary_band', 'state', 'email_domain']) AS audited (column_name)
LEFT JOIN shares USING (column_name)
GROUP BY column_name
