SELECT
    resource_type,
    id AS source_id,
    'Patient/' || patient AS subject,
    'Encounter/' || encounter AS encounter,
    code,
    description AS display,
    status,
    strftime(start_time, '%Y-%m-%dT%H:%M:%SZ') AS start_text,
    strftime(stop_time, '%Y-%m-%dT%H:%M:%SZ') AS end_text
FROM (
    SELECT 'Patient' AS resource_type, id FROM patients
    UNION ALL BY NAME SELECT 'Organization' AS resource_type, id FROM organizations
    UNION ALL BY NAME SELECT 'Practitioner' AS resource_type, id FROM providers
    UNION ALL BY NAME
    SELECT 'Encounter' AS resource_type, *,
        if(stop_time IS NULL, 'in-progress', 'finished') AS status
    FROM visits
    UNION ALL BY NAME
    SELECT 'Condition' AS resource_type, *, if(stop_time IS NULL, 'active', 'resolved') AS status
    FROM diagnoses
    UNION ALL BY NAME
    SELECT 'Procedure' AS resource_type, *, procedure_date AS start_time, 'completed' AS status
    FROM procedures
    UNION ALL BY NAME
    SELECT 'MedicationStatement' AS resource_type, *,
        if(stop_time IS NULL, 'active', 'completed') AS status
    FROM medications
)
