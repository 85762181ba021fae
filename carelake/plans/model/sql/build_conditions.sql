SELECT
    patient AS patient_source_id, encounter AS encounter_source_id, start_time, stop_time, code,
    description
FROM diagnoses
