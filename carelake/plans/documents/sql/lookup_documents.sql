SELECT patient_source_id, name, encounter_ids, total_conditions
FROM profiles
WHERE patient_source_id IN (
    SELECT source_id FROM record_requests WHERE request_kind = 'lookup' AND entity = 'patient'
)
