WITH requested AS (
    SELECT entity || ' ' || source_id AS target FROM record_requests WHERE request_kind = 'delete'
),
gone AS (
    SELECT target FROM requested
    UNION
    SELECT 'encounter ' || id FROM visits WHERE 'patient ' || patient IN (FROM requested)
),
flagged AS (
    SELECT
        table_name,
        (entity || ' ' || id IN (FROM gone)) IS TRUE AS itself,
        ('patient ' || patient IN (FROM gone)) IS TRUE AS lost_patient,
        ('encounter ' || encounter IN (FROM gone)) IS TRUE AS lost_encounter,
        ('organization ' || organization IN (FROM gone)) IS TRUE AS lost_organization,
        ('provider ' || provider IN (FROM gone)) IS TRUE AS lost_provider,
        ('payer ' || payer IN (FROM gone)) IS TRUE AS lost_payer
    FROM model_rows
    JOIN model_tables USING (table_name)
),
outcomes AS (
    SELECT
        table_name,
        itself OR lost_patient
            OR (table_name = 'appointments' AND lost_encounter)
            OR (table_name = 'payer_transitions' AND lost_payer) AS deleted,
        lost_encounter::INTEGER + lost_organization::INTEGER + lost_provider::INTEGER
            + lost_payer::INTEGER AS lost_links
    FROM flagged
)
SELECT
    table_name,
    count(*) FILTER (deleted) AS rows_deleted,
    count(*) FILTER (NOT deleted) AS rows_left,
    coalesce(sum(lost_links) FILTER (NOT deleted), 0)::BIGINT AS links_nulled
FROM model_tables
LEFT JOIN outcomes USING (table_name)
GROUP BY table_name
