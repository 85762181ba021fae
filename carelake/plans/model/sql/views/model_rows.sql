-- Every row of the model with its own source id and the source ids that it links to.
SELECT 'patients' AS table_name, id FROM patients
UNION ALL BY NAME SELECT 'organizations' AS table_name, id FROM organizations
UNION ALL BY NAME SELECT 'payers' AS table_name, id FROM payers
UNION ALL BY NAME SELECT 'providers' AS table_name, id, organization FROM providers
UNION ALL BY NAME
SELECT 'encounters' AS table_name, id, patient, organization, provider, payer FROM visits
UNION ALL BY NAME
SELECT 'appointments' AS table_name, id AS encounter, patient, organization, provider
FROM appointments
UNION ALL BY NAME SELECT 'conditions' AS table_name, patient, encounter FROM diagnoses
UNION ALL BY NAME SELECT 'procedures' AS table_name, patient, encounter FROM procedures
UNION ALL BY NAME SELECT 'medications' AS table_name, patient, encounter, payer FROM medications
UNION ALL BY NAME SELECT 'payer_transitions' AS table_name, patient, payer FROM payer_transitions
