-- The ten tables, with the entity by which requests name their rows.
SELECT *
FROM (
    VALUES ('patients', 'patient'), ('organizations', 'organization'), ('payers', 'payer'),
        ('providers', 'provider'), ('encounters', 'encounter'), ('appointments', NULL),
        ('conditions', NULL), ('procedures', NULL), ('medications', NULL),
        ('payer_transitions', NULL)
) AS listed (table_name, entity)
