SELECT * FROM staged_payers
