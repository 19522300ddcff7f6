SELECT employee_id, arg_min(beyond, steps) AS manager_id, min(reached) AS cycle_id, count(*) AS cycle_length
FROM {{line_steps}}
GROUP BY employee_id
HAVING bool_or(beyond = employee_id)
