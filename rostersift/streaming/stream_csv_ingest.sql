WITH records AS {{delivered_records}}
SELECT * EXCLUDE (raw), raw.file_name FROM {{valid_records}}
