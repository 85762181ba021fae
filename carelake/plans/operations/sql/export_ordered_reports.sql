SELECT
    report,
    row_number() OVER (
        PARTITION BY report
        ORDER BY if(report = 'provider_daily_workload', 0, value) DESC, subject, detail
    ) AS position,
    subject,
    detail,
    value::DECIMAL(18, 1) AS value
FROM (
    SELECT 'length_of_stay', organization_name, department, avg_stay_hours
    FROM department_stay_lengths
    UNION ALL
    SELECT 'overloaded_providers', provider_source_id, NULL, num_appointments FROM loads_above_mean
    UNION ALL
    SELECT 'provider_daily_workload', provider_source_id, appt_date::TEXT, num_appointments
    FROM daily_loads
    UNION ALL
    SELECT 'department_volume', department, NULL, num_encounters FROM department_hours
    UNION ALL
    SELECT 'department_utilization', department, NULL, num_encounters FROM department_hours
) AS lines (report, subject, detail, value)
