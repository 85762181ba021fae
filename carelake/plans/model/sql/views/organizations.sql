SELECT DISTINCT *
FROM staged_organizations
WHERE org_name IS NOT NULL AND id IN (SELECT organization FROM kept_encounters)
