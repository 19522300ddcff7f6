WITH month_ends AS (
    SELECT last_day(make_date(2025, m, 1)) AS month_end FROM range(1, 13) AS months (m)
), states AS (
    SELECT month_end, department, status, salary
    FROM month_ends JOIN {{cleaned_updates}} ON CAST(changed_at AS DATE) <= month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, employee_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT month_end, department, status, count(*) AS headcount, CAST(sum(salary) AS DECIMAL(20, 2)) AS payroll
FROM states
GROUP BY ALL
