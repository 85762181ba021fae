SELECT * FROM staged_payers WHERE id IS NOT NULL AND payer_name IS NOT NULL
