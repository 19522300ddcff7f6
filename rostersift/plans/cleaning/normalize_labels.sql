SELECT raw.employee_id AS raw_employee_id, department FROM {{cleaned_extract_rows}}
