SELECT
    rank, patient_source_id, name, total_encounters, total_conditions, total_expenses,
    score::DOUBLE AS risk_score
FROM risk_ranking
WHERE rank <= 5
