SELECT patient AS patient_source_id, payer AS payer_source_id, start_year, end_year, ownership
FROM payer_transitions
