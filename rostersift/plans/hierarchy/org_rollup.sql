SELECT
    reached AS manager_id,
    count(*) FILTER (steps = 1) AS direct_reports,
    count(*) AS total_reports,
    CAST(sum(salary) AS DECIMAL(20, 2)) AS payroll,
    max(steps) AS levels_below
FROM {{line_steps}} JOIN {{distinct_employees}} USING (employee_id)
WHERE steps > 0
GROUP BY reached
