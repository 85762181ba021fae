SELECT
    table_name,
    r.patient AS patient_source_id,
    v.id AS encounter_source_id,
    r.start_time::TIMESTAMP AS start_time,
    r.stop_time::TIMESTAMP AS stop_time,
    r.code,
    r.description
FROM (
    SELECT 'observations', patient, encounter, date, NULL, code, description
    FROM staged_observations
    UNION ALL
    SELECT 'immunizations', patient, encounter, date, NULL, code, description
    FROM staged_immunizations
    UNION ALL
    SELECT 'allergies', patient, encounter, start, stop, code, description FROM staged_allergies
    UNION ALL
    SELECT 'careplans', patient, encounter, start, stop, code, description FROM staged_careplans
    UNION ALL
    SELECT 'devices', patient, encounter, start, stop, code, description FROM staged_devices
    UNION ALL
    SELECT 'imaging_studies', patient, encounter, date, NULL, modality_code, modality_description
    FROM staged_imaging_studies
) AS r (table_name, patient, encounter, start_time, stop_time, code, description)
LEFT JOIN visits AS v ON v.id = r.encounter
WHERE r.patient IN (SELECT id FROM patients) AND r.code IS NOT NULL AND r.description IS NOT NULL
