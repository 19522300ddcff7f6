SELECT * EXCLUDE (raw, reason) FROM {{screened_survivors}} WHERE reason IS NULL
