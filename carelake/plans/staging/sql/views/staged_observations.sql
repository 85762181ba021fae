SELECT
    as_time(fields[1]) AS date, fields[2] AS patient, fields[3] AS encounter, fields[4] AS code,
    fields[5] AS description, fields[6] AS value, fields[7] AS units, fields[8] AS type
FROM split_lines
WHERE dataset = 'observations'
