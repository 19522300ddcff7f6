WITH cleaned AS {{cleaned_extract_rows}},
lost (column_name, raw_value, row_count) AS (
    SELECT 'hire_date', raw.hire_date, count(*) FROM cleaned WHERE hire_date IS NULL GROUP BY raw.hire_date
    UNION ALL
    SELECT 'birth_date', raw.birth_date, count(*) FROM cleaned WHERE birth_date IS NULL GROUP BY raw.birth_date
), layouts (pattern, y, m, d) AS (
    VALUES
        ('^(\d{4})-(\d\d?)-(\d\d?)$', 1, 2, 3),
        ('^(\d{4})/(\d\d?)/(\d\d?)$', 1, 2, 3),
        ('^(\d\d?)\.(\d\d?)\.(\d{4})$', 3, 2, 1),
        ('^(\d\d?)/(\d\d?)/(\d{4})$', 3, 1, 2),
        ('^(\d\d?)/(\d\d?)/(\d{4})$', 3, 2, 1),
        ('^(\d{4})(\d\d)(\d\d)$', 1, 2, 3),
        ('^(\d{4})-(\d\d)-(\d\d) \d\d:\d\d:\d\d$', 1, 2, 3)
), readings AS (
    SELECT
        lost.*,
        string_split(regexp_replace(trim(raw_value, ' '), pattern, '\1 \2 \3'), ' ') AS parts,
        TRY_CAST(nullif(parts[y], '0000') || '-' || parts[m] || '-' || parts[d] AS DATE) AS reading
    FROM lost LEFT JOIN layouts ON regexp_matches(trim(raw_value, ' '), pattern)
    WHERE raw_value IS NOT NULL
)
SELECT
    column_name,
    raw_value,
    CASE count(DISTINCT reading) WHEN 0 THEN 'unreadable' WHEN 1 THEN 'recovered' ELSE 'ambiguous' END AS outcome,
    CASE count(DISTINCT reading) WHEN 1 THEN min(reading) END AS recovered_date,
    row_count
FROM readings
GROUP BY column_name, raw_value, row_count
