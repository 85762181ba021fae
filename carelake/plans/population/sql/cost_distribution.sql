SELECT
    * EXCLUDE (everyone),
    (((2000 * num_patients + everyone) // nullif(2 * everyone, 0)) * 0.1)::DECIMAL(4, 1)
        AS percentage
FROM (SELECT *, (SELECT count(*) FROM patients) AS everyone FROM bracket_counts)
