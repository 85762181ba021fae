SELECT
    row_number() OVER (ORDER BY v.id) AS encounter_id,
    v.id AS encounter_source_id,
    p.number AS patient_id,
    p.id AS patient_source_id
FROM visits AS v
JOIN (SELECT id, row_number() OVER (ORDER BY id) AS number FROM patients) AS p ON p.id = v.patient
