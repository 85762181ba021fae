SELECT
    as_text(id) AS id,
    if(regexp_matches(org_name, '^PCP[0-9]', 'i'), org_name, proper_case(org_name)) AS org_name,
    proper_case(address) AS address,
    proper_case(city) AS city,
    as_text(COLUMNS(['state', 'zip'])),
    try_cast(number_in(COLUMNS(['lat', 'lon'])) AS DECIMAL(9, 6)),
    if(length(digits) = 10, concat_ws('-', digits[1:3], digits[4:6], digits[7:]), digits) AS phone,
    try_cast(number_in(revenue) AS DECIMAL(16, 2)) AS revenue,
    try_cast(number_in(utilization) AS DECIMAL(9, 2)) AS utilization
FROM (SELECT *, regexp_replace(as_text(phone), '[^0-9]', '', 'g') AS digits FROM raw_organizations)
