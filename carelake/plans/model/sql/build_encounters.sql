SELECT
    id AS encounter_source_id, patient AS patient_source_id, organization AS org_source_id,
    provider AS provider_source_id, payer AS payer_source_id, encounterclass, dept_group,
    start_time, stop_time, total_claim_cost
FROM visits
