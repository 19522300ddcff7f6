SELECT raw.employee_id AS raw_employee_id, hire_date, birth_date FROM {{cleaned_extract_rows}}
