SELECT * EXCLUDE (raw) FROM {{cleaned_extract_rows}}
