SELECT * FROM staged_medications
