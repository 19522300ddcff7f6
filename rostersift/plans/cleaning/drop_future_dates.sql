SELECT * FROM employees_raw WHERE coalesce(hire_date, '') <= '2026-01-01'
