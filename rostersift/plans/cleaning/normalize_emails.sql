SELECT raw.employee_id AS raw_employee_id, email FROM {{cleaned_extract_rows}}
