"""The relational model: ten validated tables, linked by foreign keys, for the study cohort."""
