SELECT
    rank, patient_source_id, name, total_expenses, total_encounters,
    len([
        described FOR described IN descriptions
        IF regexp_matches(described, 'Hypertension|Diabetes|Heart|Chronic')
    ]) AS chronic_conditions
FROM expense_ranking
WHERE total_expenses > 1000000 AND rank <= 5
