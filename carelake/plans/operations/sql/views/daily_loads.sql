SELECT
    p.id AS provider_source_id,
    p.provider_name,
    p.speciality_group AS department,
    a.start_time::DATE AS appt_date,
    count(*) AS num_appointments,
    sum(whole_minutes)::BIGINT AS total_minutes,
    (
        ((20 * sum(whole_minutes) + count(stop_time)) // (2 * count(stop_time))) * 0.1
    )::DECIMAL(18, 1) AS avg_minutes
FROM appointments AS a
JOIN providers AS p ON p.id = a.provider
GROUP BY ALL
