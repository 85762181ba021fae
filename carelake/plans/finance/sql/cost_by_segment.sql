SELECT
    CASE grouping(age_decade, gender)
        WHEN 0 THEN 'decade_gender' WHEN 1 THEN 'decade' ELSE 'all' END
        AS segment_level,
    age_decade,
    gender,
    count(*) AS num_patients,
    sum(expenses)::DECIMAL(24, 2) AS total_expenses,
    median(expenses::DOUBLE) AS median_expenses,
    count(*) FILTER (expenses > 50000) AS high_cost_patients
FROM (SELECT *, (floor(age / 10) * 10)::INTEGER AS age_decade FROM patients)
GROUP BY ROLLUP (age_decade, gender)
HAVING count(*) > 0
