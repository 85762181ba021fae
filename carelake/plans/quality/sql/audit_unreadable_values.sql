WITH typed_fields AS (
    SELECT 'patients' AS table_name, COLUMNS('date$|^lat$|^lon$|^healthcare_') FROM raw_patients
    UNION ALL BY NAME
    SELECT 'organizations' AS table_name, lat, lon, revenue, utilization FROM raw_organizations
    UNION ALL BY NAME
    SELECT 'providers' AS table_name, lat, lon, utilization FROM raw_providers
    UNION ALL BY NAME
    SELECT 'payers' AS table_name, COLUMNS('covered|revenue|customers|qols|months') FROM raw_payers
    UNION ALL BY NAME
    SELECT 'encounters' AS table_name, COLUMNS('_time|cost|coverage') FROM raw_encounters
    UNION ALL BY NAME
    SELECT 'conditions' AS table_name, start_time, stop_time FROM raw_conditions
    UNION ALL BY NAME
    SELECT 'medications' AS table_name, COLUMNS('_time|cost|coverage|dispenses')
    FROM raw_medications
    UNION ALL BY NAME
    SELECT 'procedures' AS table_name, procedure_date, base_cost FROM raw_procedures
    UNION ALL BY NAME
    SELECT 'payer_transitions' AS table_name, start_year, end_year FROM raw_payer_transitions
)
SELECT table_name, column_name, raw_value, count(*) AS num_rows
FROM typed_fields UNPIVOT (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
WHERE raw_value <> '' AND CASE
    WHEN regexp_matches(column_name, '(date|_time)$')
        THEN as_time(raw_value) IS NULL
    WHEN column_name IN ('dispenses', 'start_year', 'end_year')
        THEN try_cast(digits_in(raw_value) AS INTEGER) IS NULL
    WHEN regexp_matches(column_name, 'covered_|customers|months')
        THEN try_cast(digits_in(raw_value) AS BIGINT) IS NULL
    WHEN column_name IN ('lat', 'lon')
        THEN try_cast(number_in(raw_value) AS DECIMAL(9, 6)) IS NULL
    WHEN column_name IN ('revenue', 'amount_covered', 'amount_uncovered')
        THEN try_cast(number_in(raw_value) AS DECIMAL(16, 2)) IS NULL
    WHEN column_name = 'qols_avg'
        THEN try_cast(number_in(raw_value) AS DECIMAL(6, 3)) IS NULL
    WHEN column_name = 'utilization' AND table_name = 'organizations'
        THEN try_cast(number_in(raw_value) AS DECIMAL(9, 2)) IS NULL
    WHEN column_name = 'utilization'
        THEN try_cast(number_in(raw_value) AS DECIMAL(6, 2)) IS NULL
    ELSE try_cast(number_in(raw_value) AS DECIMAL(14, 2)) IS NULL
END
GROUP BY ALL
