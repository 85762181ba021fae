SELECT
    (row_number() OVER (ORDER BY count(*) DESC, p.id, a.organization NULLS LAST))::INTEGER AS rank,
    p.id AS provider_source_id,
    p.provider_name,
    a.organization AS org_source_id,
    a.facility AS organization_name,
    count(*) AS num_appointments,
    sum(whole_minutes)::BIGINT AS total_minutes,
    (
        ((20 * sum(whole_minutes) + count(stop_time)) // (2 * count(stop_time))) * 0.1
    )::DECIMAL(18, 1) AS avg_minutes_per_appt
FROM appointments AS a
JOIN providers AS p ON p.id = a.provider
GROUP BY p.id, p.provider_name, a.organization, a.facility
QUALIFY rank <= 10
