SELECT * RENAME (id AS payer_source_id) FROM payers
