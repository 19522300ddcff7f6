WITH employees_raw AS {{csv_scan}}
SELECT * FROM {{clean_employees}}
