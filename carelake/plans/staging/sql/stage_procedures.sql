SELECT * FROM staged_procedures
