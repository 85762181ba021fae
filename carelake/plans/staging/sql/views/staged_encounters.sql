SELECT
    as_text(id) AS id,
    as_time(COLUMNS(['start_time', 'stop_time'])),
    as_text(COLUMNS(['patient', 'organization', 'provider', 'payer'])),
    as_text(COLUMNS(['encounterclass', 'code', 'description'])),
    try_cast(number_in(COLUMNS('_cost|payer_coverage')) AS DECIMAL(14, 2)),
    as_text(COLUMNS(['reasoncode', 'reasondescription']))
FROM raw_encounters
