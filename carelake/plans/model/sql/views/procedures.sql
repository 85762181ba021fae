SELECT p.* REPLACE (v.id AS encounter)
FROM staged_procedures AS p
LEFT JOIN visits AS v ON v.id = p.encounter
WHERE p.patient IN (SELECT id FROM patients) AND p.code IS NOT NULL AND p.description IS NOT NULL
