SELECT *
FROM visits
WHERE coalesce(whole_hours, 0) < 25
    AND (
        encounterclass IS NULL
        OR lower(encounterclass)
            IN ('ambulatory', 'outpatient', 'wellness', 'urgentcare', 'emergency')
    )
