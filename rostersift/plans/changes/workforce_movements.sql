WITH moments AS (
    SELECT
        employee_id,
        changed_at,
        nullif(department, '') AS department,
        CASE WHEN salary > 0 THEN salary END AS salary,
        MAP {'active': 'Active', 'inactive': 'Inactive', 'terminated': 'Terminated'}[lower(trim(raw.status, ' '))]
            AS status
    FROM {{cleaned_updates}}
    QUALIFY update_id = max(update_id) OVER (PARTITION BY employee_id, changed_at)
), carried AS (
    SELECT
        employee_id,
        changed_at,
        row_number() OVER in_time AS version,
        last_value(department IGNORE NULLS) OVER in_time AS department,
        last_value(salary IGNORE NULLS) OVER in_time AS salary,
        last_value(status IGNORE NULLS) OVER in_time AS status
    FROM moments
    WINDOW in_time AS (PARTITION BY employee_id ORDER BY changed_at)
), steps AS (
    SELECT *, lag(struct_pack(department, salary, status)) OVER (PARTITION BY employee_id ORDER BY version) AS was
    FROM carried
), versions AS (
    SELECT *, CAST(date_trunc('month', changed_at) AS DATE) AS month, department <> was.department AS moved FROM steps
), entries AS (
    SELECT month, department, version, moved, salary, status, was FROM versions
    UNION ALL BY NAME
    SELECT month, was.department, true AS left_it FROM versions WHERE moved
)
SELECT
    month,
    department,
    count(*) FILTER (version = 1) AS first_seen,
    count(*) FILTER (moved) AS transfers_in,
    count(*) FILTER (left_it) AS transfers_out,
    count(*) FILTER (status = 'Terminated' AND was.status <> 'Terminated') AS terminations,
    count(*) FILTER (status <> 'Terminated' AND was.status = 'Terminated') AS rehires,
    count(*) FILTER (salary > was.salary) AS raises,
    count(*) FILTER (salary < was.salary) AS pay_cuts
FROM entries
GROUP BY month, department
HAVING first_seen + transfers_in + transfers_out + terminations + rehires + raises + pay_cuts > 0
