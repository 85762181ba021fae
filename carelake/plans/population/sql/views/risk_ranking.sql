SELECT (row_number() OVER (ORDER BY score DESC, patient_source_id))::INTEGER AS rank, *
FROM (
    SELECT *, 2 * total_encounters + 5 * total_conditions + total_expenses * 0.001 AS score
    FROM profiles
    WHERE total_encounters > 5
)
