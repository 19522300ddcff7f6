WITH identified AS {{cleaned_updates}},
overtaken AS (
    SELECT update_id
    FROM identified AS this
    WHERE EXISTS (
        FROM identified AS other
        WHERE other.employee_id = this.employee_id
            AND other.changed_at > this.changed_at
            AND other.received_at < this.received_at
    )
), delays AS (
    SELECT *, CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS delay
    FROM employee_updates
)
SELECT
    source_system,
    count(DISTINCT update_id) AS updates,
    count(*) - count(DISTINCT update_id) AS redeliveries,
    count(DISTINCT update_id) FILTER (delay > 86400) AS late,
    count(DISTINCT update_id) FILTER (update_id IN (FROM overtaken)) AS out_of_order,
    max(delay) AS max_delay_seconds
FROM delays
GROUP BY source_system
