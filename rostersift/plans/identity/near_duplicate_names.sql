-- The distance function counts bytes, so each pair is first respelled with one byte per code point.
WITH named AS (
    SELECT employee_id, birth_date, string_split(first_name || ' ' || last_name, '') AS letters
    FROM {{folded_people}}
), compared AS (
    SELECT
        a.employee_id AS left_id,
        b.employee_id AS right_id,
        list_sort(list_distinct(a.letters || b.letters)) AS alphabet,
        [a.letters, b.letters] AS names
    FROM named AS a JOIN named AS b ON a.birth_date = b.birth_date AND a.employee_id < b.employee_id
), respelled AS (
    SELECT *, list_transform(names, lambda letters: array_to_string(
        list_transform(letters, lambda letter: chr(list_position(alphabet, letter))), ''
    )) AS texts
    FROM compared
)
SELECT left_id, right_id, CAST(min(levenshtein(texts[1], texts[2])) AS INTEGER) AS edits
FROM respelled
GROUP BY left_id, right_id
HAVING edits <= 2
