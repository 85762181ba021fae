SELECT
    'staging' AS layer,
    (SELECT count(*) FROM raw_patients) AS num_patients,
    (SELECT count(*) FROM raw_encounters) AS num_encounters,
    (SELECT count(*) FROM raw_conditions) AS num_conditions
UNION ALL
SELECT
    unnest(['model', 'documents']),
    (SELECT count(*) FROM patients),
    (SELECT count(*) FROM visits),
    (SELECT count(*) FROM diagnoses)
UNION ALL
SELECT
    'snapshot',
    sum(if(metric = 'total_patients', value, 0))::BIGINT,
    sum(if(metric = 'departments', value, 0))::BIGINT,
    sum(if(metric = 'top_conditions', value, 0))::BIGINT
FROM snapshot_counters
