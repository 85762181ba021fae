WITH held AS (
    SELECT table_name, entity, id FROM model_rows JOIN model_tables USING (table_name)
),
winners AS (
    SELECT r.entity, source_id, arg_max(new_source_id, request_id) AS new_source_id, table_name
    FROM record_requests AS r
    JOIN held ON held.entity = r.entity AND held.id = r.source_id
    WHERE request_kind = 'rekey' AND r.new_source_id IS NOT NULL
    GROUP BY ALL
),
applied AS (
    SELECT *
    FROM winners AS w
    ANTI JOIN held ON held.entity = w.entity AND held.id = w.new_source_id
    QUALIFY count(*) OVER (PARTITION BY entity, new_source_id) = 1
),
links AS (
    SELECT *
    FROM model_rows
    UNPIVOT (source_id FOR entity IN (patient, encounter, organization, provider, payer))
)
SELECT *, 1::BIGINT AS num_rows FROM applied
UNION ALL
SELECT entity, source_id, new_source_id, links.table_name, count(*)
FROM applied
JOIN links USING (entity, source_id)
GROUP BY ALL
