SELECT
    as_text(id) AS id,
    as_time(COLUMNS(['birthdate', 'deathdate']))::DATE,
    as_text(COLUMNS(['ssn', 'drivers', 'passport', 'prefix'])),
    nullif(regexp_replace(COLUMNS(['first_name', 'last_name']), '[0-9]+\z', ''), ''),
    as_text(suffix) AS suffix,
    nullif(regexp_replace(maiden, '[0-9]+\z', ''), '') AS maiden,
    as_text(COLUMNS(['marital', 'race', 'ethnicity', 'gender', 'birthplace'])),
    as_text(COLUMNS(['address', 'city', 'state', 'county', 'zip'])),
    try_cast(number_in(COLUMNS(['lat', 'lon'])) AS DECIMAL(9, 6)),
    try_cast(number_in(COLUMNS(['healthcare_expenses', 'healthcare_coverage'])) AS DECIMAL(14, 2))
FROM raw_patients
