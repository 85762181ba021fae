WITH held AS (SELECT DISTINCT patient, description FROM diagnoses),
primaries AS (
    SELECT *, count(*) OVER (PARTITION BY description) AS primary_patients
    FROM held
    WHERE description IN ('Hypertension', 'Diabetes', 'COPD')
)
SELECT
    p.description AS primary_condition,
    (
        row_number() OVER (PARTITION BY p.description ORDER BY count(*) DESC, held.description)
    )::INTEGER AS rank,
    held.description AS co_condition,
    count(*) AS shared_patients,
    p.primary_patients
FROM primaries AS p
JOIN held ON held.patient = p.patient AND held.description <> p.description
GROUP BY p.description, held.description, p.primary_patients
QUALIFY rank <= 3
