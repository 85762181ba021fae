SELECT
    facility AS organization_name,
    dept_group AS department,
    count(*) AS num_encounters,
    (((20 * sum(whole_hours) + count(*)) // (2 * count(*))) * 0.1)::DECIMAL(18, 1) AS avg_stay_hours
FROM visits
WHERE stop_time IS NOT NULL
GROUP BY facility, dept_group
