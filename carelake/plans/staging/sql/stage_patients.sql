SELECT * FROM staged_patients
