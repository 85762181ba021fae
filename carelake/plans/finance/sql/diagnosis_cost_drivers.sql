SELECT
    reasoncode AS reason_code,
    coalesce(sum(amount) FILTER (kind = 'visit'), 0)::DECIMAL(24, 2) AS encounter_cost,
    coalesce(sum(amount) FILTER (kind = 'procedure'), 0)::DECIMAL(24, 2) AS procedure_cost,
    coalesce(sum(amount) FILTER (kind = 'medication'), 0)::DECIMAL(24, 2) AS medication_cost,
    coalesce(sum(amount), 0)::DECIMAL(24, 2) AS total_cost,
    count(DISTINCT patient) AS num_patients
FROM (
    SELECT 'visit' AS kind, reasoncode, patient, id AS encounter, claim AS amount FROM visits
    UNION ALL SELECT 'procedure', reasoncode, patient, encounter, base_cost FROM procedures
    UNION ALL SELECT 'medication', reasoncode, patient, encounter, totalcost FROM medications
)
WHERE encounter IS NOT NULL
GROUP BY reasoncode
