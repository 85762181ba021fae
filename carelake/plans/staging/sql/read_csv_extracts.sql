SELECT
    file_name,
    line_no,
    dataset,
    list_resize(lines.fields, width) AS fields,
    CASE sign(len(lines.fields) - width) WHEN -1 THEN 'short' WHEN 1 THEN 'long' ELSE 'ok' END
        AS shape
FROM split_lines AS lines
JOIN (
    VALUES ('observations', 8), ('immunizations', 6), ('allergies', 6), ('careplans', 9),
        ('devices', 7), ('imaging_studies', 10)
) AS widths (dataset, width) USING (dataset)
