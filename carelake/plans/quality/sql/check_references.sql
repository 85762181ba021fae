WITH children AS (
    SELECT 'providers' AS table_name, organization FROM raw_providers
    UNION ALL BY NAME
    SELECT 'encounters' AS table_name, patient, organization, provider, payer FROM raw_encounters
    UNION ALL BY NAME SELECT 'conditions' AS table_name, patient, encounter FROM raw_conditions
    UNION ALL BY NAME SELECT 'procedures' AS table_name, patient, encounter FROM raw_procedures
    UNION ALL BY NAME
    SELECT 'medications' AS table_name, patient, payer, encounter FROM raw_medications
    UNION ALL BY NAME
    SELECT 'payer_transitions' AS table_name, patient, payer FROM raw_payer_transitions
),
links AS (
    SELECT *
    FROM children
    UNPIVOT (id FOR column_name IN (patient, organization, provider, payer, encounter))
),
parents AS (
    SELECT 'patient' AS column_name, id FROM raw_patients
    UNION ALL SELECT 'organization', id FROM raw_organizations
    UNION ALL SELECT 'provider', id FROM raw_providers
    UNION ALL SELECT 'payer', id FROM raw_payers
    UNION ALL SELECT 'encounter', id FROM raw_encounters
)
SELECT table_name, column_name, id AS missing_id, count(*) AS num_rows
FROM links
ANTI JOIN parents USING (column_name, id)
WHERE id <> ''
GROUP BY ALL
