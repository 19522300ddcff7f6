-- The place of each raw field in a record.
SELECT *
FROM unnest([
    'employee_id', 'first_name', 'last_name', 'email', 'hire_date', 'job_title', 'department', 'salary',
    'manager_id', 'address', 'city', 'state', 'zip_code', 'birth_date', 'status'
]) WITH ORDINALITY AS fields (field, place)
