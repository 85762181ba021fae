-- Every data line with all the fields that it has.
SELECT
    file_name,
    line_no,
    dataset,
    list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
FROM extract_lines
WHERE line_no <> 1 AND line_text <> ''
