SELECT
    raw.employee_id AS raw_employee_id,
    employee_id, manager_id, salary, hire_date, birth_date, age, tenure_years, salary_band
FROM {{cleaned_extract_rows}}
