SELECT id AS patient_source_id, * EXCLUDE (id, name, expenses, age) FROM patients
