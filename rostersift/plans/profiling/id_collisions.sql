WITH clean AS (SELECT * FROM {{screened_survivors}} WHERE reason IS NULL),
collisions AS (
    SELECT employee_id, count(*) AS spellings, count(DISTINCT full_name) = 1 AS same_name
    FROM clean
    GROUP BY employee_id
    HAVING spellings > 1
)
SELECT employee_id, raw.employee_id AS raw_employee_id, full_name, email, spellings, same_name
FROM clean JOIN collisions USING (employee_id)
