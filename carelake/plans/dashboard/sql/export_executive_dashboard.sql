SELECT
    total_patients,
    high_cost_percentage,
    (SELECT count(*) FROM visits) AS total_encounters,
    (
        sign(cents) * ((2 * abs(cents) + total_patients) // (2 * total_patients)) * 0.01
    )::DECIMAL(14, 2) AS avg_cost_per_patient,
    (SELECT count(*) FROM facility_ranking WHERE rank <= 15) AS departments_count
FROM (SELECT *, (SELECT (100 * sum(expenses))::BIGINT FROM patients) AS cents FROM patient_totals)
