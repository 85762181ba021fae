SELECT
    bracket, min_cost::BIGINT AS min_cost, max_cost::BIGINT AS max_cost, count(id) AS num_patients
FROM (
    -- The brackets of lifetime expenses.
    VALUES ('Low', 0, 10000), ('Medium', 10000, 50000), ('High', 50000, 100000),
        ('Very High', 100000, 1000000), ('Extreme', 1000000, 5000000)
) AS brackets (bracket, min_cost, max_cost)
LEFT JOIN patients ON expenses >= min_cost AND expenses < max_cost
GROUP BY ALL
