SELECT
    employee_id,
    arg_max(first_name, place) FILTER (first_name <> '') AS first_name,
    arg_max(last_name, place) FILTER (last_name <> '') AS last_name,
    arg_max(email, place) FILTER (email <> '') AS email,
    arg_max(hire_date, place) FILTER (hire_date <= DATE '2026-01-01') AS hire_date,
    arg_max(department, place) FILTER (department <> '') AS department,
    arg_max(salary, place) FILTER (salary IS NOT NULL) AS salary,
    arg_max(manager_id, place) FILTER (manager_id IS NOT NULL) AS manager_id,
    arg_max(birth_date, place) FILTER (birth_date <= DATE '2026-01-01') AS birth_date,
    count(*) AS updates,
    max(changed_at) AS last_changed_at
FROM (SELECT *, row_number() OVER (ORDER BY changed_at, update_id) AS place FROM {{cleaned_updates}})
GROUP BY employee_id
