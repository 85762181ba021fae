WITH spans AS (
    SELECT t.*, y.payer_name <> 'No Insurance' AS insures
    FROM payer_transitions AS t
    JOIN payers AS y ON y.id = t.payer
    WHERE start_year <= coalesce(end_year, start_year)
),
first_years AS (
    SELECT patient, min(start_year) AS first_year
    FROM (
        SELECT patient, start_year FROM spans
        UNION SELECT patient, year(start_time) FROM kept_encounters
    )
    GROUP BY patient
),
observed AS (
    SELECT id, unnest(generate_series(first_year, least(year(deathdate), 2019))) AS seen
    FROM patients JOIN first_years ON patient = id
),
uninsured AS (
    SELECT *, seen - row_number() OVER (PARTITION BY id ORDER BY seen) AS run
    FROM observed
    WHERE NOT EXISTS (
        SELECT * FROM spans
        WHERE patient = id AND insures AND seen BETWEEN start_year AND coalesce(end_year, seen)
    )
)
SELECT
    id AS patient_source_id,
    min(seen)::INTEGER AS gap_start_year,
    max(seen)::INTEGER AS gap_end_year,
    count(*) AS num_years
FROM uninsured
GROUP BY id, run
