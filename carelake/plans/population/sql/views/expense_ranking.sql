SELECT (row_number() OVER (ORDER BY total_expenses DESC, patient_source_id))::INTEGER AS rank, *
FROM profiles
