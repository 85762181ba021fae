SELECT
    year(start_time)::INTEGER AS visit_year,
    month(start_time)::INTEGER AS visit_month,
    count(*) AS encounter_count,
    sum(claim)::DECIMAL(24, 2) AS total_cost,
    avg(claim) AS avg_cost
FROM visits
GROUP BY ALL
