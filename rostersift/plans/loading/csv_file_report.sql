WITH lines AS (
    SELECT
        file_name,
        trim(line_text, ' ') = '' AS blank,
        line_no = min(line_no) FILTER (trim(line_text, ' ') <> '') OVER (PARTITION BY file_name) AS is_header,
        length(regexp_replace(line_text, '[^"]', '', 'g')) % 2 = 1 AS unclosed,
        list_transform(
            string_split(lower(regexp_replace(line_text, '^\x{FEFF}', '')), ','),
            lambda field: regexp_replace(field, '^"(.*)"$', '\1')
        ) = [
            'employee_id', 'first_name', 'last_name', 'email', 'hire_date', 'job_title', 'department', 'salary',
            'manager_id', 'address', 'city', 'state', 'zip_code', 'birth_date', 'status'
        ] AS names_fields,
        len(string_split(regexp_replace(line_text, '"[^"]*"', '', 'g'), ',')) AS fields
    FROM employee_csv_lines
)
SELECT
    file_name,
    count(*) FILTER (is_header AND names_fields) > 0 AS header_ok,
    count(*) FILTER (is_record) AS records,
    count(*) FILTER (blank) AS blank_lines,
    count(*) FILTER (is_record AND unclosed) AS unclosed_quotes,
    count(*) FILTER (is_record AND names_fields) AS repeated_headers,
    count(*) FILTER (is_record AND NOT unclosed AND fields < 15) AS short_lines,
    count(*) FILTER (is_record AND NOT unclosed AND fields > 15) AS long_lines
FROM (SELECT *, NOT blank AND NOT is_header AS is_record FROM lines)
GROUP BY file_name
