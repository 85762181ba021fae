SELECT
    patient_source_id,
    total_encounters,
    total_conditions,
    (SELECT count(*) FROM procedures WHERE patient = patient_source_id) AS total_procedures,
    (SELECT count(*) FROM medications WHERE patient = patient_source_id) AS total_medications,
    active_conditions,
    total_expenses,
    total_coverage,
    calculated_costs,
    '1.0' AS data_version
FROM profiles
