SELECT
    (row_number() OVER (ORDER BY count(*) DESC, description))::INTEGER AS rank,
    description,
    count(*) AS num_records
FROM diagnoses
GROUP BY description
