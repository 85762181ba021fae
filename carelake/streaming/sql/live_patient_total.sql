SELECT
    snapshot_patients,
    registrations,
    snapshot_patients + registrations AS total_patients,
    last_updated
FROM (
    SELECT
        (SELECT count(*) FROM patients) AS snapshot_patients,
        count(*) FILTER (kind = 'registration') AS registrations,
        max(event_time) AS last_updated
    FROM live_events
    WHERE kind IN ('registration', 'encounter')
)
