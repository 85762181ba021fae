SELECT
    as_time(fields[1])::DATE AS start, as_time(fields[2])::DATE AS stop, fields[3] AS patient,
    fields[4] AS encounter, fields[5] AS code, fields[6] AS description
FROM split_lines
WHERE dataset = 'allergies'
