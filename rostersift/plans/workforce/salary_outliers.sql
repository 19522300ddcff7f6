WITH paid AS (
    SELECT employee_id, lower(trim(job_title, ' ')) AS job, salary FROM employees_stored WHERE salary IS NOT NULL
), quartiles AS (
    SELECT
        job,
        list(salary ORDER BY salary)[(count(*) + 3) // 4] AS q1,
        list(salary ORDER BY salary)[(3 * count(*) + 3) // 4] AS q3
    FROM paid
    GROUP BY job
    HAVING count(*) >= 5
)
SELECT employee_id, job, salary, q1, q3, CASE WHEN salary < q1 THEN 'low' ELSE 'high' END AS side
FROM paid JOIN quartiles USING (job)
WHERE salary NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
