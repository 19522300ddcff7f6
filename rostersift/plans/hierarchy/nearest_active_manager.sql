WITH active AS (
    SELECT employee_id, manager_id FROM {{distinct_employees}} WHERE active
), nearest AS (
    SELECT employee_id, arg_min(reached, steps) AS new_manager_id, min(steps) AS hops
    FROM {{line_steps}}
    WHERE steps > 0 AND reached IN (SELECT employee_id FROM active)
    GROUP BY employee_id
)
SELECT * FROM active LEFT JOIN nearest USING (employee_id) WHERE manager_id NOT IN (SELECT employee_id FROM active)
