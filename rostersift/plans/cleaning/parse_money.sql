SELECT raw.employee_id AS raw_employee_id, salary FROM {{cleaned_extract_rows}}
