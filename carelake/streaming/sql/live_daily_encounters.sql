SELECT activity_date, count(*) AS num_encounters
FROM live_events
WHERE kind = 'encounter' AND activity_date IS NOT NULL
GROUP BY activity_date
