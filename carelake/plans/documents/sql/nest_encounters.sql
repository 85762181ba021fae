WITH entries AS (
    SELECT
        v.patient,
        row_number() OVER (PARTITION BY v.patient ORDER BY v.start_time DESC, v.id DESC) AS place,
        struct_pack(
            encounter_id := v.id,
            date := struct_pack(start := v.start_time, "end" := v.stop_time),
            type := v.description,
            class := v.encounterclass,
            clinical := struct_pack(
                reason_code := v.reasoncode, reason_description := v.reasondescription
            ),
            providers := struct_pack(
                organization := v.facility, provider := d.provider_name, specialty := d.speciality
            ),
            financial := struct_pack(
                base_cost := coalesce(v.base_encounter_cost, 0),
                total_claim_cost := v.claim,
                payer_coverage := coalesce(v.payer_coverage, 0),
                payer := y.payer_name
            )
        ) AS entry
    FROM visits AS v
    LEFT JOIN providers AS d ON d.id = v.provider
    LEFT JOIN payers AS y ON y.id = v.payer
)
SELECT
    p.id AS patient_source_id,
    coalesce(list(entry ORDER BY place) FILTER (place IS NOT NULL), []) AS encounters,
    coalesce((place - 1) // 10000, 0)::INTEGER AS page,
    (count(*) OVER (PARTITION BY p.id))::INTEGER AS num_pages
FROM patients AS p
LEFT JOIN entries AS e ON e.patient = p.id
GROUP BY p.id, page
