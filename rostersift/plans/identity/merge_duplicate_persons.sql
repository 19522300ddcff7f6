WITH clusters AS {{duplicate_person_clusters}},
ranked AS (
    SELECT
        stored.*,
        own.cluster_id,
        own.cluster_size,
        nullif(coalesce(managers.cluster_id, stored.manager_id), own.cluster_id) AS manager,
        row_number() OVER (PARTITION BY own.cluster_id ORDER BY updated_at DESC NULLS LAST, stored) AS place
    FROM employees_stored AS stored
    JOIN clusters AS own ON own.employee_id = stored.employee_id
    LEFT JOIN clusters AS managers ON managers.employee_id = stored.manager_id
), merged AS (
    SELECT
        cluster_id,
        cluster_size,
        first(first_name ORDER BY place) FILTER (trim(first_name, ' ') <> '') AS first_name,
        first(last_name ORDER BY place) FILTER (trim(last_name, ' ') <> '') AS last_name,
        first(email ORDER BY place) FILTER (trim(email, ' ') <> '') AS email,
        first(job_title ORDER BY place) FILTER (trim(job_title, ' ') <> '') AS job_title,
        first(department ORDER BY place) FILTER (trim(department, ' ') <> '') AS department,
        first(status ORDER BY place) FILTER (trim(status, ' ') <> '') AS status,
        any_value(hire_date ORDER BY place) AS hire_date,
        any_value(birth_date ORDER BY place) AS birth_date,
        any_value(salary ORDER BY place) AS salary,
        any_value(manager ORDER BY place) AS manager_id,
        first(struct_pack(address, city, state, zip_code) ORDER BY coalesce(trim(address, ' '), '') = '', place) AS home
    FROM ranked
    GROUP BY cluster_id, cluster_size
)
SELECT
    cluster_id AS employee_id,
    first_name,
    last_name,
    concat_ws(' ', first_name, last_name) AS full_name,
    email,
    string_split(email, '@')[2] AS email_domain,
    hire_date,
    job_title,
    department,
    salary,
    CASE WHEN salary > 80000 THEN 'Senior' WHEN salary >= 50000 THEN 'Mid' WHEN salary < 50000 THEN 'Junior' END
        AS salary_band,
    manager_id,
    home.*,
    birth_date,
    floor((DATE '2026-01-01' - birth_date) / 365.25)::INTEGER AS age,
    TRY_CAST(round((DATE '2026-01-01' - hire_date) / 365.25, 1) AS DECIMAL(3, 1)) AS tenure_years,
    status,
    cluster_size AS merged_ids
FROM merged
