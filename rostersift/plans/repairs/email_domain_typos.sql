WITH domains AS (
    SELECT email_domain, count(*) AS row_count FROM {{cleaned_extract_rows}} WHERE email IS NOT NULL GROUP BY ALL
)
SELECT
    rare.email_domain,
    rare.row_count,
    common.email_domain AS suggested_domain,
    common.row_count AS suggested_rows,
    CAST(levenshtein(rare.email_domain, common.email_domain) AS INTEGER) AS edits
FROM domains AS rare JOIN domains AS common ON common.row_count >= 20 * rare.row_count
WHERE levenshtein(rare.email_domain, common.email_domain) <= 2
QUALIFY row_number() OVER (PARTITION BY rare.email_domain ORDER BY common.row_count DESC, common.email_domain) = 1
