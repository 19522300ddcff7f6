SELECT raw.employee_id AS raw_employee_id, hire_date, tenure_years FROM {{cleaned_extract_rows}}
