SELECT
    (row_number() OVER (ORDER BY count(*) DESC, code, description))::INTEGER AS rank,
    code,
    description,
    count(*) AS num_cases
FROM diagnoses
WHERE encounter IS NOT NULL
GROUP BY code, description
QUALIFY rank <= 10
