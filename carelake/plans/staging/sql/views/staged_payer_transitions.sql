SELECT
    as_text(patient) AS patient,
    try_cast(digits_in(COLUMNS(['start_year', 'end_year'])) AS INTEGER),
    as_text(COLUMNS(['payer', 'ownership']))
FROM raw_payer_transitions
