SELECT list_contains(descriptions, 'Hypertension') AS has_hypertension, count(*) AS num_patients
FROM profiles
WHERE list_contains(descriptions, 'Diabetes')
GROUP BY ALL
