-- One row per patient with their visits and diagnoses as lists, newest first.
SELECT
    p.id AS patient_source_id,
    p.name,
    p.birthdate,
    p.age,
    p.expenses AS total_expenses,
    coalesce(p.healthcare_coverage, 0) AS total_coverage,
    coalesce(v.ids, []) AS encounter_ids,
    coalesce(v.starts, []) AS visit_starts,
    coalesce(v.stops, []) AS visit_stops,
    coalesce(len(v.ids), 0) AS total_encounters,
    coalesce(v.claims, 0)::DECIMAL(24, 2) AS calculated_costs,
    coalesce(d.descriptions, []) AS descriptions,
    coalesce(d.active, []) AS active_conditions,
    coalesce(len(d.descriptions), 0) AS total_conditions
FROM patients AS p
LEFT JOIN (
    SELECT
        patient,
        list(id ORDER BY start_time DESC, id DESC) AS ids,
        list(start_time ORDER BY start_time DESC, id DESC) AS starts,
        list(stop_time ORDER BY start_time DESC, id DESC) AS stops,
        sum(claim) AS claims
    FROM visits
    GROUP BY patient
) AS v ON v.patient = p.id
LEFT JOIN (
    SELECT
        patient,
        list(description ORDER BY start_time DESC, description DESC) AS descriptions,
        list(description ORDER BY start_time DESC, description DESC)
            FILTER (stop_time IS NULL) AS active
    FROM diagnoses
    GROUP BY patient
) AS d ON d.patient = p.id
