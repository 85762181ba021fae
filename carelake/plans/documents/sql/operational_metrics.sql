SELECT
    'operational_dashboard' AS metrics_id,
    (SELECT count(*) FROM patients) AS total_patients_migrated,
    0::BIGINT AS total_errors,
    '2017-2018' AS data_timeframe,
    (
        SELECT coalesce(list(
            struct_pack(
                department := facility, encounter_count, average_stay_hours := avg_stay_hours
            )
            ORDER BY encounter_count DESC, facility
        ), [])
        FROM facility_stay_lengths
    ) AS department_utilization,
    (
        SELECT coalesce(list(struct_pack(condition := description, num_records) ORDER BY rank), [])
        FROM condition_ranking
        WHERE rank <= 10
    ) AS top_conditions
