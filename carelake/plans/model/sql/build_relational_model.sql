WITH candidates AS (
    SELECT 'organizations' AS table_name, count(DISTINCT id) AS num_candidates
    FROM staged_organizations WHERE id IN (SELECT organization FROM kept_encounters)
    UNION ALL SELECT 'payers', count(id) FROM staged_payers
    UNION ALL
    SELECT 'encounters', count(*) FROM kept_encounters WHERE patient IN (SELECT id FROM patients)
    UNION ALL
    SELECT 'conditions', count(*) FROM staged_conditions WHERE patient IN (SELECT id FROM patients)
    UNION ALL
    SELECT 'procedures', count(*) FROM staged_procedures WHERE patient IN (SELECT id FROM patients)
    UNION ALL
    SELECT 'medications', count(*)
    FROM staged_medications WHERE patient IN (SELECT id FROM patients)
),
loaded AS (
    SELECT t.table_name, count(r.table_name) AS num_loaded
    FROM model_tables AS t
    LEFT JOIN model_rows AS r ON r.table_name = t.table_name
    GROUP BY ALL
)
SELECT table_name, num_loaded, coalesce(num_candidates - num_loaded, 0) AS num_rejected
FROM loaded
LEFT JOIN candidates USING (table_name)
