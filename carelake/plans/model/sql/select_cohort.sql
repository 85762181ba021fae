SELECT
    patient AS patient_source_id,
    count(*) AS num_encounters,
    patient IN (SELECT id FROM patients) AS has_record
FROM kept_encounters
GROUP BY patient
