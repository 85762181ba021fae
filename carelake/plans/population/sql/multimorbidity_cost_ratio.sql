SELECT *, multi_avg_expenses / nullif(other_avg_expenses, 0) AS cost_ratio
FROM (
    SELECT
        count(*) FILTER (chronic_conditions >= 2) AS multi_patients,
        count(*) FILTER (chronic_conditions < 2) AS other_patients,
        avg(total_expenses) FILTER (chronic_conditions >= 2) AS multi_avg_expenses,
        avg(total_expenses) FILTER (chronic_conditions < 2) AS other_avg_expenses
    FROM chronic_counts
)
