WITH gaps AS (
    SELECT 'patients' AS table_name, id AS row_ref,
        COLUMNS(['id']) IS NULL
    FROM staged_patients
    UNION ALL BY NAME
    SELECT 'organizations' AS table_name, id AS row_ref,
        COLUMNS(['id', 'org_name']) IS NULL
    FROM staged_organizations
    UNION ALL BY NAME
    SELECT 'providers' AS table_name, id AS row_ref,
        COLUMNS(['id']) IS NULL
    FROM staged_providers
    UNION ALL BY NAME
    SELECT 'payers' AS table_name, id AS row_ref,
        COLUMNS(['id', 'payer_name']) IS NULL
    FROM staged_payers
    UNION ALL BY NAME
    SELECT 'encounters' AS table_name, id AS row_ref,
        COLUMNS(['id', 'start_time', 'patient']) IS NULL
    FROM staged_encounters
    UNION ALL BY NAME
    SELECT 'conditions' AS table_name, patient AS row_ref,
        COLUMNS(['patient', 'code', 'description']) IS NULL
    FROM staged_conditions
    UNION ALL BY NAME
    SELECT 'procedures' AS table_name, patient AS row_ref,
        COLUMNS(['patient', 'code', 'description']) IS NULL
    FROM staged_procedures
    UNION ALL BY NAME
    SELECT 'medications' AS table_name, patient AS row_ref,
        COLUMNS(['patient', 'code', 'description']) IS NULL
    FROM staged_medications
    UNION ALL BY NAME
    SELECT 'payer_transitions' AS table_name, patient AS row_ref,
        COLUMNS(['patient', 'payer']) IS NULL
    FROM staged_payer_transitions
)
SELECT table_name, column_name, row_ref
FROM gaps UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_ref))))
WHERE missing
