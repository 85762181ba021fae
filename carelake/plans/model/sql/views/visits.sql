SELECT
    e.* REPLACE (o.id AS organization, d.id AS provider, y.id AS payer),
    o.org_name AS facility,
    coalesce(e.total_claim_cost, 0) AS claim,
    coalesce(departments.dept_group, 'Other / Unknown') AS dept_group,
    date_sub('minute', e.start_time, e.stop_time) AS whole_minutes,
    date_sub('hour', e.start_time, e.stop_time) AS whole_hours
FROM kept_encounters AS e
LEFT JOIN organizations AS o ON o.id = e.organization
LEFT JOIN providers AS d ON d.id = e.provider
LEFT JOIN payers AS y ON y.id = e.payer
LEFT JOIN (
    -- The department group of each encounter class.
    VALUES
        ('emergency', 'Acute Care (ER/Urgent)'),
        ('urgentcare', 'Acute Care (ER/Urgent)'),
        ('inpatient', 'Inpatient / Acute'),
        ('outpatient', 'Outpatient Clinic'),
        ('ambulatory', 'Ambulatory / Clinic'),
        ('wellness', 'Primary / Preventive')
) AS departments (class, dept_group) ON departments.class = lower(e.encounterclass)
WHERE e.patient IN (SELECT id FROM patients) AND (e.stop_time < e.start_time) IS NOT TRUE
