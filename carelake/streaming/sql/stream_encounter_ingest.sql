SELECT
    id AS encounter_source_id, patient AS patient_source_id, dept_group, start_time, stop_time,
    total_claim_cost
FROM visits
