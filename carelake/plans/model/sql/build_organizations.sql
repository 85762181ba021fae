SELECT * RENAME (id AS org_source_id) FROM organizations
