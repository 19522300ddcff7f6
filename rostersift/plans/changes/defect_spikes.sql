WITH daily AS (
    SELECT *
    FROM {{stream_quality_windows}}
        UNPIVOT (defects FOR defect IN (invalid_emails, future_hire_dates, missing_ids, missing_salaries))
), compared AS (
    SELECT
        today.*,
        CAST(sum(earlier.deliveries) AS BIGINT) AS usual_deliveries,
        CAST(sum(earlier.defects) AS BIGINT) AS usual_defects
    FROM daily AS today
    LEFT JOIN daily AS earlier ON (today.source_system, today.defect) = (earlier.source_system, earlier.defect)
        AND today.change_day - earlier.change_day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT
    change_day, source_system, defect, defects, deliveries, usual_defects, usual_deliveries,
    coalesce(defects >= 1.5 * expected AND 2 * (sqrt(defects) - sqrt(expected)) >= 3, false) AS is_spike
FROM (SELECT *, (usual_defects + 1) / (usual_deliveries + 1) * deliveries AS expected FROM compared)
