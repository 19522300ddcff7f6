SELECT raw.employee_id AS raw_employee_id, status FROM {{cleaned_extract_rows}}
