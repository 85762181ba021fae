SELECT report, num_rows, coalesce(members, 0)::BIGINT AS total
FROM (
    SELECT 'length_of_stay', count(*), sum(num_encounters) FROM department_stay_lengths
    UNION ALL SELECT 'top_diagnoses', count(*), sum(num_cases) FROM commonest_diagnoses
    UNION ALL SELECT 'provider_workload', count(*), sum(num_appointments) FROM busiest_pairings
    UNION ALL SELECT 'overloaded_providers', count(*), sum(num_appointments) FROM loads_above_mean
    UNION ALL SELECT 'provider_daily_workload', count(*), sum(num_appointments) FROM daily_loads
    UNION ALL SELECT 'department_volume', count(*), sum(num_encounters) FROM department_hours
    UNION ALL SELECT 'department_utilization', count(*), sum(num_encounters) FROM department_hours
) AS reports (report, num_rows, members)
