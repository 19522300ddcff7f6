-- The cleaned rows of a table named records that have every required field and are not hired in the future.
SELECT *
FROM {{cleaned_records}}
WHERE hire_date <= DATE '2026-01-01' AND COLUMNS(['employee_id', 'first_name', 'last_name', 'email']) IS NOT NULL
