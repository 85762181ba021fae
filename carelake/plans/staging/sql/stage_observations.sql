SELECT * RENAME (date AS observed_at) FROM staged_observations
