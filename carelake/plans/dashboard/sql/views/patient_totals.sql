SELECT
    *,
    (
        ((2000 * high_cost_patients + total_patients) // nullif(2 * total_patients, 0)) * 0.1
    )::DECIMAL(4, 1) AS high_cost_percentage
FROM (
    SELECT count(*) AS total_patients, count(*) FILTER (expenses > 50000) AS high_cost_patients
    FROM patients
)
