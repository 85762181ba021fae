SELECT 'top_conditions' AS report, rank, description AS subject, num_records::DOUBLE AS score
FROM condition_ranking WHERE rank <= 10
UNION ALL
SELECT 'facility_costs', rank, facility, total_encounters FROM facility_ranking WHERE rank <= 8
UNION ALL
SELECT 'high_cost_patients', rank, patient_source_id, total_expenses
FROM expense_ranking WHERE rank <= 5 AND total_expenses > 50000
UNION ALL
SELECT 'risk_scores', rank, patient_source_id, score FROM risk_ranking WHERE rank <= 5
UNION ALL
SELECT 'high_cost_count', 1, NULL, count(*) FROM patients WHERE expenses > 50000
UNION ALL
SELECT 'active_condition_count', 1, NULL, count(*)
FROM profiles WHERE list_contains(active_conditions, 'Hypertensive disorder')
