SELECT
    'total_patients' AS metric,
    NULL::VARCHAR AS item,
    (SELECT count(*) FROM patients) + count(*) AS value
FROM live_events
WHERE kind = 'registration'
UNION ALL
SELECT 'daily_encounters', activity_date::VARCHAR, count(*)
FROM live_events
WHERE kind = 'encounter' AND activity_date IS NOT NULL
GROUP BY activity_date
UNION ALL
SELECT 'departments', facility, total_encounters FROM running_facility_totals
