SELECT
    fields[1] AS id, as_time(fields[2]) AS date, fields[3] AS patient, fields[4] AS encounter,
    fields[5] AS bodysite_code, fields[6] AS bodysite_description, fields[7] AS modality_code,
    fields[8] AS modality_description, fields[9] AS sop_code, fields[10] AS sop_description
FROM split_lines
WHERE dataset = 'imaging_studies'
