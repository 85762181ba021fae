WITH changes AS (
    SELECT facility, unnest([start_time, stop_time]) AS moment, unnest([1, -1]) AS change
    FROM visits
    WHERE facility IS NOT NULL AND stop_time > start_time
),
loads AS (
    SELECT facility, moment, sum(change) OVER (PARTITION BY facility ORDER BY moment) AS in_progress
    FROM changes
)
SELECT facility, in_progress::BIGINT AS peak_visits, moment AS peak_at
FROM loads
QUALIFY row_number() OVER (PARTITION BY facility ORDER BY in_progress DESC, moment) = 1
