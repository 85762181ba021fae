SELECT facility, 'warning' AS severity, total_encounters, snapshot_encounters <= 250 AS is_new
FROM running_facility_totals
WHERE facility IS NOT NULL AND total_encounters > 250
