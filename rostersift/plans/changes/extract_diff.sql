WITH before AS (
    SELECT employee_id, list(clean ORDER BY clean) AS was FROM {{prior_clean_employees}} AS clean GROUP BY employee_id
), after AS (
    SELECT employee_id, list(clean ORDER BY clean) AS now FROM {{clean_employees}} AS clean GROUP BY employee_id
)
SELECT
    employee_id,
    CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN len(was) = 1 AND len(now) = 1 THEN concat_ws(
        ',',
        CASE WHEN was[1].first_name IS DISTINCT FROM now[1].first_name THEN 'first_name' END,
        CASE WHEN was[1].last_name IS DISTINCT FROM now[1].last_name THEN 'last_name' END,
        CASE WHEN was[1].email IS DISTINCT FROM now[1].email THEN 'email' END,
        CASE WHEN was[1].hire_date IS DISTINCT FROM now[1].hire_date THEN 'hire_date' END,
        CASE WHEN was[1].job_title IS DISTINCT FROM now[1].job_title THEN 'job_title' END,
        CASE WHEN was[1].department IS DISTINCT FROM now[1].department THEN 'department' END,
        CASE WHEN was[1].salary IS DISTINCT FROM now[1].salary THEN 'salary' END,
        CASE WHEN was[1].manager_id IS DISTINCT FROM now[1].manager_id THEN 'manager_id' END,
        CASE WHEN was[1].address IS DISTINCT FROM now[1].address THEN 'address' END,
        CASE WHEN was[1].city IS DISTINCT FROM now[1].city THEN 'city' END,
        CASE WHEN was[1].state IS DISTINCT FROM now[1].state THEN 'state' END,
        CASE WHEN was[1].zip_code IS DISTINCT FROM now[1].zip_code THEN 'zip_code' END,
        CASE WHEN was[1].birth_date IS DISTINCT FROM now[1].birth_date THEN 'birth_date' END,
        CASE WHEN was[1].status IS DISTINCT FROM now[1].status THEN 'status' END
    ) END AS changed_fields
FROM before FULL JOIN after USING (employee_id)
WHERE was IS DISTINCT FROM now
