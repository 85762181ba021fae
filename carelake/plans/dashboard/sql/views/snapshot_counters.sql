SELECT 'total_patients' AS metric, NULL::VARCHAR AS item, count(*) AS value FROM patients
UNION ALL SELECT 'high_cost_patients', NULL, count(*) FROM patients WHERE expenses > 50000
UNION ALL SELECT 'departments', facility, total_encounters FROM facility_ranking WHERE rank <= 15
UNION ALL SELECT 'top_conditions', description, num_records FROM condition_ranking WHERE rank <= 20
UNION ALL
SELECT 'cost_distribution', replace(lower(bracket), ' ', '_'), num_patients FROM bracket_counts
