SELECT raw.employee_id AS raw_employee_id, birth_date, age FROM {{cleaned_extract_rows}}
