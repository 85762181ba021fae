-- Each row with the models that it is in: 1 for the earlier, 2 for the later, 3 for both.
WITH kept AS (
    SELECT DISTINCT *, [1, 3, 2][year(start_time) - 2015] AS models
    FROM staged_encounters
    WHERE id IS NOT NULL AND patient IS NOT NULL AND year(start_time) BETWEEN 2016 AND 2018
),
people AS (
    SELECT patient AS id, bit_or(models) AS models
    FROM kept WHERE patient IN (SELECT id FROM staged_patients) GROUP BY patient
),
places AS (
    SELECT o.id, bit_or(models) AS models
    FROM kept JOIN staged_organizations AS o ON o.id = organization
    WHERE org_name IS NOT NULL GROUP BY o.id
),
clinicians AS (
    SELECT p.id, p.organization, bit_or(models) AS models
    FROM kept JOIN staged_providers AS p ON p.id = provider GROUP BY ALL
),
stays AS (
    SELECT * FROM kept
    WHERE patient IN (SELECT id FROM people) AND (stop_time < start_time) IS NOT TRUE
),
records (table_name, patient, encounter) AS (
    SELECT 'conditions', patient, encounter FROM staged_conditions
    WHERE code || description IS NOT NULL
    UNION ALL
    SELECT 'procedures', patient, encounter FROM staged_procedures
    WHERE code || description IS NOT NULL
    UNION ALL
    SELECT 'medications', patient, encounter FROM staged_medications
    WHERE code || description IS NOT NULL AND (payer IS NULL OR payer IN (SELECT id FROM payers))
    UNION ALL
    SELECT 'payer_transitions', patient, NULL FROM staged_payer_transitions
    WHERE payer IN (SELECT id FROM payers)
),
members (table_name, source_id, models, models_of_link) AS (
    SELECT 'patients', id, models, NULL FROM people
    UNION ALL SELECT 'organizations', id, models, NULL FROM places
    UNION ALL SELECT 'payers', id, 3, NULL FROM payers
    UNION ALL SELECT 'encounters', id, models, NULL FROM stays
    UNION ALL
    SELECT 'providers', c.id, c.models, places.models
    FROM clinicians AS c LEFT JOIN places ON places.id = c.organization
    UNION ALL
    SELECT 'appointments', id, models, NULL FROM stays
    WHERE coalesce(date_sub('hour', start_time, stop_time), 0) < 25
        AND coalesce(lower(encounterclass), 'ambulatory')
            IN ('ambulatory', 'outpatient', 'wellness', 'urgentcare', 'emergency')
    UNION ALL
    SELECT table_name, people.id, people.models, stays.models
    FROM records JOIN people ON people.id = records.patient LEFT JOIN stays ON stays.id = encounter
)
SELECT
    table_name,
    source_id,
    ['deleted', 'inserted', if(models_of_link < 3, 'updated', 'unchanged')][models] AS change
FROM members
