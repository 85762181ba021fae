SELECT
    p.id AS patient_source_id, p.first_name, p.last_name, p.birthdate,
    v.id AS encounter_source_id, v.start_time AS encounter_start, v.encounterclass,
    v.total_claim_cost, d.code, d.description, d.start_time AS condition_start,
    d.stop_time AS condition_stop
FROM diagnoses AS d
JOIN visits AS v ON v.id = d.encounter
JOIN patients AS p ON p.id = v.patient
