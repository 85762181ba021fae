SELECT id AS encounter_source_id, patient AS patient_source_id, start_time
FROM kept_encounters
WHERE patient IN (
    SELECT patient FROM kept_encounters GROUP BY patient
    ORDER BY md5('7:' || patient), patient
    LIMIT 1000
)
