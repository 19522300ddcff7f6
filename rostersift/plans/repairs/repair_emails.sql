WITH cleaned AS {{cleaned_extract_rows}},
domains AS (
    SELECT email_domain, count(*) AS uses FROM cleaned WHERE email IS NOT NULL GROUP BY ALL HAVING uses >= 20
), malformed AS (
    SELECT raw.email AS raw_email, count(*) AS row_count FROM cleaned WHERE email IS NULL GROUP BY ALL
), tidied AS (
    SELECT
        *,
        string_split(regexp_replace(trim(lower(raw_email), ' .' || chr(9) || chr(160)), '@+', '@', 'g'), ';') AS parts,
        CASE WHEN list_unique(parts) = 1 THEN parts[1] END AS address
    FROM malformed
), readings AS (
    SELECT raw_email, row_count, address AS repaired_email, 'stray_characters' AS repair, 1 AS uses FROM tidied
    UNION ALL
    SELECT raw_email, row_count, left(address, -length(email_domain)) || '@' || email_domain, 'missing_at', uses
    FROM tidied JOIN domains ON ends_with(address, email_domain)
    UNION ALL
    SELECT raw_email, row_count, address || email_domain[instr(email_domain, '.'):], 'missing_ending', uses
    FROM tidied JOIN domains ON ends_with(address, '@' || split_part(email_domain, '.', 1))
)
SELECT raw_email, row_count, repaired_email, repair
FROM readings
WHERE regexp_full_match(repaired_email, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')
    AND (repair = 'stray_characters' OR NOT contains(repaired_email, '.@'))
QUALIFY uses * 100 >= 90 * sum(uses) OVER (PARTITION BY raw_email)
