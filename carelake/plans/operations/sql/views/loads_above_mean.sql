SELECT
    p.id AS provider_source_id,
    p.provider_name,
    p.speciality_group AS department,
    num_appointments,
    total_minutes
FROM (
    SELECT provider, count(*) AS num_appointments, sum(whole_minutes)::BIGINT AS total_minutes
    FROM appointments
    GROUP BY provider
    QUALIFY count(*) > avg(count(*)) OVER ()
) AS busy
JOIN providers AS p ON p.id = busy.provider
