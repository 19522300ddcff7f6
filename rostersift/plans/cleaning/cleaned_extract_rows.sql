-- Every row of the current extract with the field rules applied.
WITH records AS (SELECT * FROM employees_raw)
SELECT * FROM {{cleaned_records}}
