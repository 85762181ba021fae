SELECT
    'total_patients' AS metric,
    NULL::TEXT AS item,
    total_patients AS snapshot_value,
    total_patients + (SELECT count(*) FROM live_events WHERE kind = 'registration') AS value,
    NULL::TEXT AS severity,
    NULL::TEXT AS message
FROM patient_totals
UNION ALL
SELECT
    'high_cost_patients', NULL, high_cost_patients, high_cost_patients,
    if(5 * high_cost_patients > 4 * total_patients, 'critical', NULL) AS severity,
    '🚨 ' || upper(severity) || ': ' || high_cost_percentage
        || '% of patients are high-cost (>$50K) - Review cost management strategies'
FROM patient_totals
UNION ALL
SELECT
    'departments', facility, snapshot_encounters, total_encounters,
    if(facility IS NOT NULL AND total_encounters > 250, 'warning', NULL) AS severity,
    '⚠️ ' || upper(severity) || ': ' || facility || ' has extreme utilization (' || total_encounters
        || ' encounters) - Consider resource allocation'
FROM running_facility_totals
