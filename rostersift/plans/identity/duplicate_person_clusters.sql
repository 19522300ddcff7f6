WITH RECURSIVE people AS {{folded_people}},
sharers (ids) AS (
    SELECT list(DISTINCT employee_id) FROM people WHERE email IS NOT NULL GROUP BY email
    UNION ALL
    SELECT list(DISTINCT employee_id)
    FROM people
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND birth_date IS NOT NULL
    GROUP BY first_name, last_name, birth_date
), links AS (
    SELECT source, unnest(ids) AS target FROM (SELECT unnest(ids) AS source, ids FROM sharers WHERE len(ids) <= 20)
), connected (employee_id, other) AS (
    SELECT employee_id, employee_id FROM people
    UNION
    SELECT employee_id, target FROM connected JOIN links ON source = other
)
SELECT employee_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM connected GROUP BY employee_id
