WITH condition_lists AS (
    SELECT patient AS id, list(
        struct_pack(
            description,
            code,
            timeline := struct_pack(
                start := start_time, "end" := stop_time, is_active := stop_time IS NULL
            )
        )
        ORDER BY start_time DESC, description DESC, code DESC, stop_time DESC
    ) AS entries
    FROM diagnoses
    GROUP BY patient
),
procedure_lists AS (
    SELECT patient AS id, list(
        struct_pack(description, code, date := procedure_date, cost := coalesce(base_cost, 0))
        ORDER BY procedure_date DESC, description DESC, code DESC, coalesce(base_cost, 0) DESC
    ) AS entries
    FROM procedures
    GROUP BY patient
),
medication_lists AS (
    SELECT patient AS id, list(
        struct_pack(
            description,
            timeline := struct_pack(start := start_time, "end" := stop_time),
            cost := struct_pack(base := coalesce(base_cost, 0), total := coalesce(totalcost, 0))
        )
        ORDER BY start_time DESC, description DESC, stop_time DESC, coalesce(base_cost, 0) DESC,
            coalesce(totalcost, 0) DESC
    ) AS entries
    FROM medications
    GROUP BY patient
)
SELECT
    id AS patient_source_id,
    coalesce(condition_lists.entries, []) AS conditions,
    coalesce(procedure_lists.entries, []) AS procedures,
    coalesce(medication_lists.entries, []) AS medications
FROM patients
LEFT JOIN condition_lists USING (id)
LEFT JOIN procedure_lists USING (id)
LEFT JOIN medication_lists USING (id)
