SELECT
    facility,
    count(*) FILTER (NOT is_live) AS snapshot_encounters,
    count(*) FILTER (is_live) AS new_encounters,
    count(*) AS total_encounters
FROM (
    SELECT facility, false AS is_live FROM visits
    UNION ALL SELECT facility, true FROM live_events WHERE kind = 'encounter'
)
GROUP BY facility
