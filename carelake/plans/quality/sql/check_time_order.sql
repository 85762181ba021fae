SELECT id AS encounter_source_id, 'stop_before_start' AS rule_name, start_time, stop_time
FROM staged_encounters
WHERE id IS NOT NULL AND stop_time < start_time
UNION
SELECT id, 'negative_duration', start_time, stop_time
FROM staged_encounters
WHERE id IS NOT NULL
    AND stop_time <= start_time - INTERVAL 60 SECOND
    AND (
        encounterclass IS NULL
        OR lower(encounterclass)
            IN ('ambulatory', 'outpatient', 'wellness', 'urgentcare', 'emergency')
    )
