SELECT
    department,
    num_encounters,
    num_appointments,
    (((minutes + 3) // 6) * 0.1)::DECIMAL(18, 1) AS total_encounter_hours,
    (((10 * minutes + 3 * closed) // nullif(6 * closed, 0)) * 0.01)::DECIMAL(18, 2)
        AS avg_stay_hours
FROM (
    SELECT
        v.dept_group AS department,
        count(*) AS num_encounters,
        count(a.id) AS num_appointments,
        coalesce(sum(v.whole_minutes), 0) AS minutes,
        count(v.stop_time) AS closed
    FROM visits AS v
    LEFT JOIN appointments AS a ON a.id = v.id
    GROUP BY v.dept_group
)
