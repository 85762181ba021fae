SELECT
    patient AS patient_source_id, encounter AS encounter_source_id, payer AS payer_source_id,
    start_time, stop_time, code, description, base_cost, payer_coverage, dispenses,
    totalcost AS total_cost, reasoncode AS reason_code, reasondescription AS reason_description
FROM medications
