SELECT patient_source_id, name, total_encounters, total_expenses, count(*) OVER () AS total_matches
FROM profiles
WHERE patient_source_id IN (
    SELECT patient
    FROM diagnoses
    WHERE regexp_matches(description, 'diabet|heart (disease|failure)', 'i')
)
