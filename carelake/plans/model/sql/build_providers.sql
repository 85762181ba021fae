SELECT
    id AS provider_source_id, organization AS org_source_id, provider_name,
    speciality AS specialty, speciality_group
FROM providers
