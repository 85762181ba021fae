SELECT
    patient_source_id,
    strftime(birthdate, '%Y-%m-%d') AS birthdate,
    [strftime(moment, '%Y-%m-%dT%H:%M:%S') FOR moment IN visit_starts] AS visit_starts,
    [strftime(moment, '%Y-%m-%dT%H:%M:%S') FOR moment IN visit_stops] AS visit_ends,
    descriptions AS condition_descriptions
FROM profiles
