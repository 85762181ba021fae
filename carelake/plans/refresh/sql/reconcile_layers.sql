WITH earlier AS (
    SELECT DISTINCT patient AS id
    FROM staged_encounters AS e
    WHERE e.id IS NOT NULL
        AND year(start_time) IN (2016, 2017)
        AND patient IN (SELECT id FROM staged_patients)
)
SELECT
    count(patients.id) AS model_patients,
    count(earlier.id) AS document_patients,
    count(earlier.id) + (SELECT count(*) FROM live_events WHERE kind = 'registration')
        AS dashboard_patients,
    count(*) - count(earlier.id) AS patients_without_document,
    count(*) - count(patients.id) AS documents_without_patient
FROM patients
FULL JOIN earlier ON earlier.id = patients.id
