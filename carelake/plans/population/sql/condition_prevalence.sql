SELECT
    pattern,
    num_patients,
    (((2000 * num_patients + everyone) // nullif(2 * everyone, 0)) * 0.1)::DECIMAL(4, 1)
        AS percentage
FROM (
    SELECT
        pattern,
        count(DISTINCT patient) AS num_patients,
        (SELECT count(*) FROM patients) AS everyone
    FROM (
        -- The tracked cardiovascular conditions.
        VALUES ('Hypertension'), ('Heart Disease'), ('Myocardial Infarction'),
            ('Atrial Fibrillation'), ('Congestive heart failure')
    ) AS tracked (pattern)
    LEFT JOIN diagnoses ON contains(lower(description), lower(pattern))
    GROUP BY pattern
)
