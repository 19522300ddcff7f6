-- The distance is measured in bytes here, so each character beyond ASCII is first narrowed to one byte.
WITH spellings AS (
    SELECT
        column_name,
        lower(trim(value, ' ')) AS spelling,
        count(*) AS row_count
    FROM {{raw_cells}}
    WHERE column_name IN ('department', 'status') AND trim(value, ' ') <> ''
    GROUP BY ALL
), pairs AS (
    SELECT
        rare.*,
        common.spelling AS suggestion,
        common.row_count AS suggested_rows,
        array_to_string(list_distinct(regexp_extract_all(rare.spelling || suggestion, '[^ -~]')), '') AS wide,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow,
        levenshtein(translate(rare.spelling, wide, narrow), translate(suggestion, wide, narrow)) AS distance
    FROM spellings AS rare JOIN spellings AS common USING (column_name)
    WHERE common.row_count >= 20 * rare.row_count
)
SELECT column_name, spelling, row_count, suggestion, suggested_rows, CAST(distance AS INTEGER) AS edits
FROM pairs
WHERE distance <= 2 AND 2 * distance < length(spelling)
    AND NOT (column_name = 'status' AND spelling IN ('active', 'inactive', 'terminated'))
QUALIFY row_number() OVER (PARTITION BY column_name, spelling ORDER BY distance, suggested_rows DESC, suggestion) = 1
