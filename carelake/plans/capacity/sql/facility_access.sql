WITH distances AS (
    SELECT p.id AS patient, o.id AS organization, p.state, p.city, 2 * 6371 * asin(sqrt(
        sin(radians(p.lat::DOUBLE - o.lat) / 2) ^ 2
        + cos(radians(p.lat)) * cos(radians(o.lat))
        * sin(radians(p.lon::DOUBLE - o.lon) / 2) ^ 2
    )) AS km
    FROM patients AS p
    LEFT JOIN organizations AS o
        ON abs(o.lat) <= 90 AND abs(o.lon) <= 180 AND o.lat <> 0 AND o.lon <> 0
    WHERE abs(p.lat) <= 90 AND abs(p.lon) <= 180 AND p.lat <> 0 AND p.lon <> 0
),
per_patient AS (
    SELECT patient, state, city, min(km) AS nearest, count(id) AS trips,
        sum(km) FILTER (id IS NOT NULL) AS travelled
    FROM distances LEFT JOIN visits USING (patient, organization) GROUP BY ALL
)
SELECT state, city, count(*) AS num_patients, avg(nearest) AS avg_nearest_km,
    max(nearest) AS max_nearest_km, sum(trips)::BIGINT AS num_visits,
    sum(travelled) / sum(trips) AS avg_travel_km
FROM per_patient GROUP BY ALL
