WITH filled AS (
    SELECT 'patients' AS table_name, count(*) AS num_rows, count(COLUMNS(*))
    FROM staged_patients
    UNION ALL BY NAME
    SELECT 'organizations' AS table_name, count(*) AS num_rows, count(COLUMNS(*))
    FROM staged_organizations
    UNION ALL BY NAME
    SELECT 'providers' AS table_name, count(*) AS num_rows, count(COLUMNS(*))
    FROM staged_providers
    UNION ALL BY NAME
    SELECT 'payers' AS table_name, count(*) AS num_rows, count(COLUMNS(*))
    FROM staged_payers
    UNION ALL BY NAME
    SELECT 'encounters' AS table_name, count(*) AS num_rows, count(COLUMNS(*))
    FROM staged_encounters
    UNION ALL BY NAME
    SELECT 'conditions' AS table_name, count(*) AS num_rows, count(COLUMNS(*))
    FROM staged_conditions
    UNION ALL BY NAME
    SELECT 'medications' AS table_name, count(*) AS num_rows, count(COLUMNS(*))
    FROM staged_medications
    UNION ALL BY NAME
    SELECT 'procedures' AS table_name, count(*) AS num_rows, count(COLUMNS(*))
    FROM staged_procedures
    UNION ALL BY NAME
    SELECT 'payer_transitions' AS table_name, count(*) AS num_rows, count(COLUMNS(*))
    FROM staged_payer_transitions
    UNION ALL BY NAME
    SELECT 'observations' AS table_name, count(*) AS num_rows, count(COLUMNS(*))
    FROM staged_observations
    UNION ALL BY NAME
    SELECT 'immunizations' AS table_name, count(*) AS num_rows, count(COLUMNS(*))
    FROM staged_immunizations
    UNION ALL BY NAME
    SELECT 'allergies' AS table_name, count(*) AS num_rows, count(COLUMNS(*))
    FROM staged_allergies
    UNION ALL BY NAME
    SELECT 'careplans' AS table_name, count(*) AS num_rows, count(COLUMNS(*))
    FROM staged_careplans
    UNION ALL BY NAME
    SELECT 'devices' AS table_name, count(*) AS num_rows, count(COLUMNS(*))
    FROM staged_devices
    UNION ALL BY NAME
    SELECT 'imaging_studies' AS table_name, count(*) AS num_rows, count(COLUMNS(*))
    FROM staged_imaging_studies
)
SELECT table_name, column_name, num_rows, num_rows - num_filled AS num_nulls
FROM filled UNPIVOT (num_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, num_rows))))
