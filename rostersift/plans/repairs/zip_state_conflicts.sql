WITH counted AS (
    SELECT trim(zip_code, ' ')[:5] AS zip, upper(trim(state, ' ')) AS state, count(*) AS row_count
    FROM employees_raw
    WHERE regexp_matches(zip_code, '^ *[0-9]{5}') AND trim(state, ' ') <> ''
    GROUP BY 1, 2
)
SELECT *, first(state) OVER by_rows AS usual_state, first(row_count) OVER by_rows AS usual_rows
FROM counted
WINDOW by_rows AS (PARTITION BY zip ORDER BY row_count DESC, state)
QUALIFY state <> usual_state
