SELECT
    employee_id,
    CASE WHEN closes_loop THEN 'loop' WHEN beyond IS NULL THEN 'top' ELSE 'broken' END AS outcome,
    CASE WHEN NOT closes_loop THEN reached END AS top_id,
    CASE WHEN NOT closes_loop THEN steps END AS depth
FROM {{line_steps}}
QUALIFY steps = max(steps) OVER (PARTITION BY employee_id)
