SELECT
    (
        row_number() OVER (ORDER BY chronic_conditions DESC, total_expenses DESC, patient_source_id)
    )::INTEGER AS rank,
    patient_source_id, name, chronic_conditions, total_encounters, total_expenses
FROM chronic_counts
WHERE chronic_conditions >= 2
QUALIFY rank <= 10
