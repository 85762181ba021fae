SELECT
    rank,
    patient_source_id,
    name,
    total_expenses,
    coalesce(array_to_string(active_conditions[1:3], ', '), '') AS active_conditions,
    count(*) OVER () AS high_cost_count
FROM expense_ranking
WHERE total_expenses > 50000
QUALIFY rank <= 5
