WITH listed AS (
    SELECT DISTINCT *, (stop_time < start_time) IS NOT TRUE AS in_order
    FROM staged_encounters
    JOIN (VALUES (2016), (2017)) AS windows (first_year)
        ON year(start_time) BETWEEN first_year AND first_year + 1
    WHERE id IS NOT NULL AND patient IN (SELECT id FROM staged_patients)
)
SELECT
    patient AS patient_source_id,
    concat(first_year, '-', first_year + 1) AS data_timeframe,
    count(*) FILTER (in_order) AS total_encounters,
    coalesce(sum(total_claim_cost) FILTER (in_order), 0)::DECIMAL(24, 2) AS calculated_costs,
    max(start_time) FILTER (in_order) AS latest_start
FROM listed
GROUP BY patient, first_year
QUALIFY first_year = max(first_year) OVER (PARTITION BY patient)
