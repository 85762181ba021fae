SELECT 'departments' AS metric, rank, facility AS item, total_encounters AS value
FROM facility_ranking WHERE rank <= 5
UNION ALL
SELECT 'top_conditions', rank, description, num_records FROM condition_ranking WHERE rank <= 5
