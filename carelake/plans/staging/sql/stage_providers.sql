SELECT * FROM staged_providers
