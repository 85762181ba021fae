SELECT facility, patient AS patient_source_id, count(*) AS num_encounters
FROM visits
WHERE facility IS NOT NULL
GROUP BY facility, patient
HAVING count(*) > 50
