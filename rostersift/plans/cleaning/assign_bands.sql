SELECT raw.employee_id AS raw_employee_id, salary, salary_band FROM {{cleaned_extract_rows}}
