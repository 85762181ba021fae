SELECT
    'high_cost_share' AS rule_name,
    NULL::VARCHAR AS subject,
    'critical' AS severity,
    100 * high_cost_patients / total_patients AS value
FROM patient_totals
WHERE 100 * high_cost_patients > 80 * total_patients
UNION ALL
SELECT 'facility_utilization', facility, 'warning', total_encounters
FROM facility_ranking
WHERE facility IS NOT NULL AND total_encounters > 250
UNION ALL
SELECT 'frequent_visitors', facility, 'alert', count(*)
FROM regular_visitors
GROUP BY facility
HAVING count(*) > 50
