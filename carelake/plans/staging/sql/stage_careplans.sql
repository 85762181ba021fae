SELECT * FROM staged_careplans
