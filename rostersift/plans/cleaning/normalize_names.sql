SELECT raw.employee_id AS raw_employee_id, first_name, last_name FROM {{cleaned_extract_rows}}
