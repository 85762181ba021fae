SELECT
    activity_date,
    facility,
    count(*) AS num_encounters,
    CASE WHEN count(*) > 10 THEN 'High' WHEN count(*) > 5 THEN 'Normal' ELSE 'Low' END AS status
FROM live_events
WHERE kind = 'encounter' AND activity_date IS NOT NULL
GROUP BY activity_date, facility
