SELECT table_name, id AS source_id, count(*) AS num_rows
FROM (
    SELECT 'patients' AS table_name, id FROM raw_patients
    UNION ALL SELECT 'organizations', id FROM raw_organizations
    UNION ALL SELECT 'providers', id FROM raw_providers
    UNION ALL SELECT 'payers', id FROM raw_payers
    UNION ALL SELECT 'encounters', id FROM raw_encounters
)
WHERE id <> ''
GROUP BY ALL
HAVING count(*) > 1
