SELECT
    as_time(COLUMNS(['start_time', 'stop_time'])),
    as_text(COLUMNS(['patient', 'payer', 'encounter', 'code', 'description'])),
    try_cast(number_in(COLUMNS(['base_cost', 'payer_coverage'])) AS DECIMAL(14, 2)),
    try_cast(digits_in(dispenses) AS INTEGER) AS dispenses,
    try_cast(number_in(totalcost) AS DECIMAL(14, 2)) AS totalcost,
    as_text(COLUMNS(['reasoncode', 'reasondescription']))
FROM raw_medications
