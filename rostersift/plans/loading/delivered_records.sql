-- The records of all CSV files, with their file names. A field is quoted, maybe unclosed, or runs to the next comma.
WITH split AS (
    SELECT
        file_name,
        list_transform(regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1), lambda field: nullif(
            CASE WHEN field[1] = '"' THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                ELSE field END,
            ''
        )) AS f
    FROM employee_csv_lines
    WHERE trim(line_text, ' ') <> ''
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
)
SELECT
    f[1] AS employee_id, f[2] AS first_name, f[3] AS last_name, f[4] AS email, f[5] AS hire_date,
    f[6] AS job_title, f[7] AS department, f[8] AS salary, f[9] AS manager_id, f[10] AS address,
    f[11] AS city, f[12] AS state, f[13] AS zip_code, f[14] AS birth_date, f[15] AS status,
    file_name
FROM split
