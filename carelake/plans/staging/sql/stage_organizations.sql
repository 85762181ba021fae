SELECT * FROM staged_organizations
