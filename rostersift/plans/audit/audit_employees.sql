WITH banded AS (
    SELECT salary_band FROM employees_stored
), figures AS (
    SELECT 'row_count' AS report, *, NULL AS pct FROM {{row_count}} UNPIVOT (value FOR item IN (COLUMNS(*)))
    UNION ALL SELECT 'uniqueness', *, NULL FROM {{uniqueness}} UNPIVOT (value FOR item IN (COLUMNS(*)))
    UNION ALL SELECT 'required_nulls', *, NULL FROM {{required_nulls}} UNPIVOT (value FOR item IN (COLUMNS(*)))
    UNION ALL SELECT 'future_dates', *, NULL FROM {{future_date_count}} UNPIVOT (value FOR item IN (COLUMNS(*)))
    UNION ALL SELECT 'age', *, NULL FROM {{age_summary}} UNPIVOT INCLUDE NULLS (value FOR item IN (COLUMNS(*)))
    UNION ALL SELECT 'tenure', *, NULL FROM {{tenure_summary}} UNPIVOT INCLUDE NULLS (value FOR item IN (COLUMNS(*)))
    UNION ALL SELECT 'salary_band', * FROM {{band_shares}}
    UNION ALL SELECT 'department', *, NULL FROM {{department_distribution}}
    UNION ALL SELECT 'status', *, NULL FROM {{status_distribution}}
)
SELECT report, item, CAST(value AS DECIMAL(20, 1)) AS value, CAST(pct AS DECIMAL(4, 1)) AS pct FROM figures
