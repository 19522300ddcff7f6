-- The field rules, applied to a table named records. Each raw row stays available as the struct raw.
WITH parsed AS (
    SELECT
        records AS raw,
        list_transform([employee_id, manager_id], lambda t:
            CASE WHEN regexp_full_match(t, '[[:space:]]*[+-]?[0-9]+[[:space:]]*') THEN TRY_CAST(t AS BIGINT) END
        ) AS ids,
        list_transform([first_name, last_name, department], lambda t: array_to_string(
            list_transform(string_split(trim(t, ' '), ' '), lambda word: upper(word[:1]) || lower(word[2:])), ' '
        )) AS proper,
        list_transform([hire_date, birth_date], lambda t:
            CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') AND t >= '0001' THEN TRY_CAST(t AS DATE) END
        ) AS days,
        lower(trim(email, ' ')) AS mailbox,
        regexp_replace(salary, '[$,"]', '', 'g') AS amount
    FROM records
), typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(mailbox, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') THEN mailbox END AS email,
        CASE WHEN regexp_full_match(amount, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
            THEN TRY_CAST(TRY_CAST(amount AS DECIMAL(38, 20)) AS DECIMAL(10, 2)) END AS salary
    FROM parsed
)
SELECT
    ids[1] AS employee_id,
    proper[1] AS first_name,
    proper[2] AS last_name,
    concat_ws(' ', proper[1], proper[2]) AS full_name,
    email,
    string_split(email, '@')[2] AS email_domain,
    days[1] AS hire_date,
    raw.job_title,
    CASE proper[3] WHEN 'It' THEN 'IT' WHEN 'Hr' THEN 'HR' ELSE proper[3] END AS department,
    salary,
    CASE WHEN salary > 80000 THEN 'Senior' WHEN salary >= 50000 THEN 'Mid' WHEN salary < 50000 THEN 'Junior' END
        AS salary_band,
    ids[2] AS manager_id,
    raw.address,
    raw.city,
    raw.state,
    raw.zip_code,
    days[2] AS birth_date,
    CAST(floor((DATE '2026-01-01' - days[2]) / 365.25) AS INTEGER) AS age,
    TRY_CAST(round((DATE '2026-01-01' - days[1]) / 365.25, 1) AS DECIMAL(3, 1)) AS tenure_years,
    CASE lower(raw.status) WHEN 'inactive' THEN 'Inactive' WHEN 'terminated' THEN 'Terminated' ELSE 'Active' END
        AS status,
    raw
FROM typed
