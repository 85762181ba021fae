SELECT * RENAME (start AS start_date, stop AS stop_date) FROM staged_allergies
