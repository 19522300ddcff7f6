WITH banded AS {{clean_employees}}
SELECT * FROM {{band_shares}}
