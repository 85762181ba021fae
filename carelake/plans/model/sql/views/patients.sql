SELECT DISTINCT
    *,
    first_name || ' ' || last_name AS name,
    coalesce(healthcare_expenses, 0) AS expenses,
    CASE
        WHEN birthdate <= DATE '2019-02-28'
            THEN 2019 - year(birthdate) - (strftime(birthdate, '%m-%d') > '02-28')::INTEGER
        ELSE 2019 - year(birthdate) + (strftime(birthdate, '%m-%d') < '02-28')::INTEGER
    END::INTEGER AS age
FROM staged_patients
WHERE id IN (SELECT patient FROM kept_encounters)
