SELECT
    as_time(fields[1]) AS date, fields[2] AS patient, fields[3] AS encounter, fields[4] AS code,
    fields[5] AS description, try_cast(number_in(fields[6]) AS DECIMAL(14, 2)) AS base_cost
FROM split_lines
WHERE dataset = 'immunizations'
