SELECT DISTINCT
    p.* REPLACE (o.id AS organization),
    CASE
        WHEN speciality ILIKE '%pediatric%' THEN 'Pediatrics'
        WHEN speciality ILIKE '%cardio%' THEN 'Cardiology'
        WHEN speciality ILIKE '%oncology%' THEN 'Oncology'
        WHEN speciality ILIKE '%gastroenterology%' THEN 'Gastroenterology'
        WHEN speciality ILIKE '%neurology%' THEN 'Neurology'
        WHEN lower(speciality) IN ('psychiatry', 'clinical psychologist', 'clinical social worker')
            THEN 'Mental Health'
        WHEN lower(speciality) IN ('family practice', 'general practice', 'internal medicine')
            THEN 'Primary Care / General'
        WHEN lower(speciality) = 'emergency medicine' THEN 'Emergency Medicine'
        WHEN speciality ILIKE '%critical care%' THEN 'Critical Care / ICU'
        WHEN speciality ILIKE '%radiology%' OR speciality ILIKE '%nuclear medicine%'
            THEN 'Radiology / Imaging'
        ELSE 'Other / Unknown'
    END AS speciality_group
FROM staged_providers AS p
LEFT JOIN organizations AS o ON o.id = p.organization
WHERE p.id IN (SELECT provider FROM kept_encounters)
