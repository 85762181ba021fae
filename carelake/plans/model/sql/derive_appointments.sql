SELECT
    id AS encounter_source_id, patient AS patient_source_id, organization AS org_source_id,
    provider AS provider_source_id, start_time AS appointment_datetime,
    whole_minutes::INTEGER AS duration_minutes, encounterclass AS appointment_class,
    'completed' AS status
FROM appointments
