SELECT
    patient AS patient_source_id, encounter AS encounter_source_id, procedure_date, code,
    description, base_cost, reasoncode AS reason_code, reasondescription AS reason_description
FROM procedures
