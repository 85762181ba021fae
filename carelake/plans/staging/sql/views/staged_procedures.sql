SELECT
    as_time(procedure_date) AS procedure_date,
    as_text(COLUMNS(['patient', 'encounter', 'code', 'description'])),
    try_cast(number_in(base_cost) AS DECIMAL(14, 2)) AS base_cost,
    as_text(COLUMNS(['reasoncode', 'reasondescription']))
FROM raw_procedures
