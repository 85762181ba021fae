SELECT
    as_text(id) AS id,
    CASE
        WHEN lower(payer_name) = 'unitedhealthcare' THEN 'United Healthcare'
        ELSE proper_case(replace(payer_name, '_', ' '))
    END AS payer_name,
    as_text(COLUMNS(['address', 'city', 'state_headquartered', 'zip', 'phone'])),
    try_cast(number_in(COLUMNS('^amount_|^revenue')) AS DECIMAL(16, 2)),
    try_cast(digits_in(COLUMNS('covered_|^unique_customers')) AS BIGINT),
    try_cast(number_in(qols_avg) AS DECIMAL(6, 3)) AS qols_avg,
    try_cast(digits_in(member_months) AS BIGINT) AS member_months
FROM raw_payers
