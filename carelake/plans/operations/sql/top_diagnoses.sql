SELECT * FROM commonest_diagnoses
