SELECT
    count(*) AS num_providers,
    count(*) FILTER (busiest) AS top_providers,
    coalesce(sum(handled), 0)::BIGINT AS num_appointments,
    coalesce(sum(handled) FILTER (busiest), 0)::BIGINT AS top_appointments,
    sum(handled) FILTER (busiest) / sum(handled) AS top_share
FROM (
    SELECT
        count(*) AS handled,
        row_number() OVER (ORDER BY count(*) DESC) <= (count(*) OVER () + 9) // 10 AS busiest
    FROM appointments
    WHERE provider IS NOT NULL
    GROUP BY provider
)
