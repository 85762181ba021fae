SELECT
    as_time(COLUMNS(['start_time', 'stop_time'])),
    as_text(COLUMNS(['patient', 'encounter', 'code', 'description']))
FROM raw_conditions
