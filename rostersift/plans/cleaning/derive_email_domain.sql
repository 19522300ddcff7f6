SELECT raw.employee_id AS raw_employee_id, email, email_domain FROM {{cleaned_extract_rows}}
