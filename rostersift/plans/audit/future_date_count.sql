SELECT count(*) FILTER (hire_date > DATE '2026-01-01') AS future_hire_dates FROM employees_stored
