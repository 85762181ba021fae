SELECT * FROM staged_conditions
