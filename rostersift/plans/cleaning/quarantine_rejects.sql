SELECT *, 'duplicate_id' AS reason FROM (SELECT * FROM employees_raw EXCEPT ALL SELECT * FROM {{dedupe_by_key}})
UNION ALL
SELECT raw.*, reason FROM {{screened_survivors}} WHERE reason IS NOT NULL
