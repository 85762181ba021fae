SELECT
    * EXCLUDE (everyone),
    (((2000 * num_records + everyone) // (2 * everyone)) * 0.1)::DECIMAL(18, 1) AS per_100_patients
FROM (SELECT *, (SELECT count(*) FROM patients) AS everyone FROM condition_ranking)
WHERE rank <= 10
