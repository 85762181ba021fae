SELECT
    (row_number() OVER (ORDER BY count(*) DESC, facility))::INTEGER AS rank,
    facility,
    count(*) AS total_encounters,
    sum(claim)::DECIMAL(24, 2) AS total_revenue,
    avg(claim) AS avg_claim_cost,
    count(DISTINCT patient) AS unique_patients,
    count(*) / count(DISTINCT patient) AS encounters_per_patient
FROM visits
GROUP BY facility
