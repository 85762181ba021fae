SELECT
    from_department,
    dept_group AS to_department,
    count(*) AS num_moves,
    count(DISTINCT patient) AS num_patients,
    avg(date_sub('second', earlier_start, start_time)) / 3600 AS avg_gap_hours
FROM (
    SELECT
        *,
        lag(dept_group) OVER history AS from_department,
        lag(start_time) OVER history AS earlier_start
    FROM visits
    WINDOW history AS (PARTITION BY patient ORDER BY start_time, id)
)
WHERE from_department IS NOT NULL
GROUP BY ALL
