WITH banded AS (
    SELECT salary_band
    FROM {{cleaned_updates}}
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT * FROM {{band_shares}}
