-- The stored rows that have an id, with their texts in the form in which they are matched.
SELECT DISTINCT
    employee_id,
    birth_date,
    nullif(lower(trim(COLUMNS(['first_name', 'last_name', 'email']), ' ')), '') AS "\0"
FROM employees_stored
WHERE employee_id IS NOT NULL
