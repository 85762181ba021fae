SELECT c.* REPLACE (v.id AS encounter)
FROM staged_conditions AS c
LEFT JOIN visits AS v ON v.id = c.encounter
WHERE c.patient IN (SELECT id FROM patients) AND c.code IS NOT NULL AND c.description IS NOT NULL
