SELECT
    patient_source_id, name, active_conditions, total_encounters, count(*) OVER () AS total_matches
FROM profiles
WHERE list_contains(active_conditions, 'Hypertensive disorder')
