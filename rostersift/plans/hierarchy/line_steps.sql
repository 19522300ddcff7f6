-- Every employee with each person on their line, themselves included, and the steps to first reach that person.
WITH RECURSIVE people AS {{distinct_employees}},
walk (employee_id, reached, beyond, steps, passed) AS (
    SELECT employee_id, employee_id, manager_id, 0, [employee_id] FROM people
    UNION ALL
    SELECT walk.employee_id, people.employee_id, people.manager_id, steps + 1, list_append(passed, people.employee_id)
    FROM walk JOIN people ON people.employee_id = walk.beyond
    WHERE NOT list_contains(passed, people.employee_id)
)
SELECT employee_id, reached, beyond, steps, coalesce(list_contains(passed, beyond), false) AS closes_loop FROM walk
