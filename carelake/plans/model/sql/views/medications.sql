SELECT m.* REPLACE (v.id AS encounter)
FROM staged_medications AS m
LEFT JOIN visits AS v ON v.id = m.encounter
WHERE m.patient IN (SELECT id FROM patients)
    AND m.code IS NOT NULL
    AND m.description IS NOT NULL
    AND (m.payer IS NULL OR m.payer IN (SELECT id FROM payers))
