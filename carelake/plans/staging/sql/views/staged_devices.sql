SELECT
    as_time(fields[1]) AS start, as_time(fields[2]) AS stop, fields[3] AS patient,
    fields[4] AS encounter, fields[5] AS code, fields[6] AS description, fields[7] AS udi
FROM split_lines
WHERE dataset = 'devices'
