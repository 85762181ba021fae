SELECT *
FROM staged_payer_transitions
WHERE patient IN (SELECT id FROM patients) AND payer IN (SELECT id FROM payers)
