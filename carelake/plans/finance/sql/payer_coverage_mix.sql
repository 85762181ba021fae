WITH insured AS (
    SELECT DISTINCT patient, payer, covered_year
    FROM payer_transitions
    JOIN (VALUES (2017), (2018)) AS years (covered_year)
        ON start_year <= covered_year AND (end_year IS NULL OR covered_year <= end_year)
)
SELECT
    v.payer AS payer_source_id,
    year(v.start_time)::INTEGER AS visit_year,
    y.payer_name,
    count(*) AS num_encounters,
    sum(v.claim)::DECIMAL(24, 2) AS total_claims,
    sum(coalesce(v.payer_coverage, 0))::DECIMAL(24, 2) AS total_covered,
    count(*) - count(i.patient) AS unbacked_encounters
FROM visits AS v
LEFT JOIN payers AS y ON y.id = v.payer
LEFT JOIN insured AS i
    ON i.patient = v.patient AND i.payer = v.payer AND i.covered_year = year(v.start_time)
GROUP BY 1, 2, 3
