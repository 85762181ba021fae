SELECT * FROM staged_encounters
