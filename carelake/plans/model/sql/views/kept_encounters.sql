SELECT DISTINCT *
FROM staged_encounters
WHERE id IS NOT NULL
    AND patient IS NOT NULL
    AND start_time >= TIMESTAMP '2017-01-01'
    AND start_time < TIMESTAMP '2019-01-01'
