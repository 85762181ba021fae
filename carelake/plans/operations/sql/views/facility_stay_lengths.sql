SELECT facility, count(*) AS encounter_count, avg(whole_hours) AS avg_stay_hours
FROM visits
WHERE facility IS NOT NULL AND stop_time IS NOT NULL
GROUP BY facility
