SELECT
    *,
    coalesce(round(
        (
            sum(avg_age * num_patients) OVER ()
                / sum(num_patients) FILTER (avg_age IS NOT NULL) OVER ()
        )::DECIMAL(18, 10),
        1
    ), 0)::DECIMAL(5, 1) AS overall_avg_age
FROM (SELECT gender, count(*) AS num_patients, avg(age) AS avg_age FROM patients GROUP BY gender)
