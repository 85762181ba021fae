SELECT 'encounterclass' AS column_name, encounterclass AS bad_value, count(*) AS num_rows
FROM raw_encounters
WHERE lower(encounterclass)
    NOT IN ('', 'ambulatory', 'outpatient', 'wellness', 'urgentcare', 'emergency', 'inpatient')
GROUP BY encounterclass
UNION ALL
SELECT 'kind', kind, count(*)
FROM activity_feed
WHERE kind NOT IN ('', 'registration', 'encounter')
GROUP BY kind
