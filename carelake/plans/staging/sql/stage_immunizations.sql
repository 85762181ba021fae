SELECT * FROM staged_immunizations
