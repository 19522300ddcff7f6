WITH lines AS (
    SELECT
        file_name,
        line_no,
        regexp_replace(line_text, '^\x{FEFF}', '') AS line,
        ['employee_id', 'first_name', 'last_name', 'email', 'hire_date', 'job_title', 'department', 'salary',
            'manager_id', 'address', 'city', 'state', 'zip_code', 'birth_date', 'status'] AS standard
    FROM employee_csv_lines
), split AS (
    SELECT
        *,
        list_transform(regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1), lambda field: nullif(
            CASE WHEN field[1] = '"' THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
                ELSE field END,
            ''
        )) AS fields
    FROM lines
    WHERE trim(line, ' ') <> ''
), named AS (
    SELECT
        *,
        first(CASE WHEN is_header THEN names ELSE standard END) OVER (PARTITION BY file_name ORDER BY line_no) AS layout
    FROM (SELECT *, [lower(field) FOR field IN fields] AS names, list_has_all(names, standard) AS is_header FROM split)
), judged AS (
    SELECT
        *,
        list_position(layout, 'salary') AS pay,
        fields[pay] || ',' || fields[pay + 1] AS amount,
        CASE
            WHEN len(regexp_extract_all(line, '"')) % 2 = 1 THEN 'damaged'
            WHEN len(fields) = len(layout) THEN 'complete'
            WHEN len(fields) = len(layout) + 1 AND regexp_full_match(amount, '[$][0-9]{1,3},[0-9]{3}([.][0-9]+)?')
                THEN 'rejoined'
            WHEN len(fields) > len(layout) AND list_count(fields[len(layout) + 1:]) = 0 THEN 'trimmed'
            ELSE 'damaged'
        END AS outcome
    FROM named
    WHERE NOT is_header
), mended AS (
    SELECT
        *,
        CASE WHEN outcome = 'rejoined' THEN fields[:pay - 1] || [amount] || fields[pay + 2:]
            WHEN outcome <> 'damaged' THEN fields END AS kept
    FROM judged
)
SELECT
    file_name, line_no, outcome,
    f[1] AS employee_id, f[2] AS first_name, f[3] AS last_name, f[4] AS email, f[5] AS hire_date,
    f[6] AS job_title, f[7] AS department, f[8] AS salary, f[9] AS manager_id, f[10] AS address,
    f[11] AS city, f[12] AS state, f[13] AS zip_code, f[14] AS birth_date, f[15] AS status
FROM (SELECT *, [kept[list_position(layout, name)] FOR name IN standard] AS f FROM mended)
