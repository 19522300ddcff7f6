-- The clean rows of the prior extract.
WITH employees_raw AS (SELECT * FROM employees_prior)
SELECT * FROM {{clean_employees}}
