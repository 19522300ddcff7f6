SELECT raw.employee_id, first_name, last_name, full_name, email, email_domain, department, status
FROM {{cleaned_extract_rows}}
