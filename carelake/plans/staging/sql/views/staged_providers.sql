SELECT
    as_text(COLUMNS(['id', 'organization'])),
    proper_case(translate(provider_name, '_0123456789', ' ')) AS provider_name,
    as_text(gender) AS gender,
    proper_case(replace(speciality, '_', ' ')) AS speciality,
    proper_case(replace(address, '_', ' ')) AS address,
    proper_case(replace(city, '_', ' ')) AS city,
    as_text(COLUMNS(['state', 'zip'])),
    try_cast(number_in(COLUMNS(['lat', 'lon'])) AS DECIMAL(9, 6)),
    try_cast(number_in(utilization) AS DECIMAL(6, 2)) AS utilization
FROM raw_providers
