WITH clock AS (
    SELECT tick, isodow(tick)::INTEGER AS weekday, hour(tick)::INTEGER AS hour_of_day
    FROM range(TIMESTAMP '2017-01-01', TIMESTAMP '2019-01-01', INTERVAL 1 HOUR) AS ticks (tick)
),
slots AS (
    SELECT weekday, hour_of_day, 3600 * count(*) AS available FROM clock GROUP BY ALL
),
hours AS (
    SELECT
        facility,
        start_time,
        least(coalesce(stop_time, start_time), TIMESTAMP '2019-01-01') AS until,
        unnest(generate_series(date_trunc('hour', start_time), until, INTERVAL 1 HOUR)) AS tick
    FROM visits
    WHERE facility IS NOT NULL
),
used AS (
    SELECT
        facility, weekday, hour_of_day,
        count(*) FILTER (start_time >= tick) AS arrivals,
        sum(date_sub('second', greatest(start_time, tick), least(until, tick + INTERVAL 1 HOUR)))
            AS occupied
    FROM hours JOIN clock USING (tick)
    GROUP BY ALL
)
SELECT
    facility, weekday, hour_of_day,
    coalesce(arrivals, 0) AS num_arrivals,
    coalesce(occupied, 0) / available AS avg_in_progress
FROM (SELECT DISTINCT facility FROM hours) CROSS JOIN slots
LEFT JOIN used USING (facility, weekday, hour_of_day)
