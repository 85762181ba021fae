SELECT
    fields[1] AS id, as_time(fields[2]) AS start, as_time(fields[3]) AS stop, fields[4] AS patient,
    fields[5] AS encounter, fields[6] AS code, fields[7] AS description, fields[8] AS reasoncode,
    fields[9] AS reasondescription
FROM split_lines
WHERE dataset = 'careplans'
