WITH watched AS (
    SELECT facility FROM facility_ranking WHERE facility IS NOT NULL ORDER BY rank LIMIT 1
)
SELECT
    *,
    (
        SELECT count(DISTINCT patient) FROM diagnoses WHERE description ILIKE '%hypertension%'
    ) AS hypertension_count,
    (FROM watched) AS watched_facility,
    (SELECT count(*) FROM regular_visitors JOIN watched USING (facility)) AS frequent_visitors
FROM patient_totals
