SELECT
    'analytics_summary' AS summary_id,
    count(*) AS total_patients,
    avg(total_encounters) AS avg_encounters_per_patient,
    coalesce(sum(total_expenses), 0)::DECIMAL(24, 2) AS total_healthcare_costs,
    count(*) FILTER (total_expenses > 50000) AS high_cost_patients_count,
    [
        'Hypertension', 'Heart Disease', 'Myocardial Infarction', 'Atrial Fibrillation',
        'Congestive heart failure'
    ] AS tracked_conditions
FROM profiles
