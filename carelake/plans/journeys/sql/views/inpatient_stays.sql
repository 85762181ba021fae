SELECT
    *,
    EXISTS (
        SELECT 1
        FROM visits AS later
        WHERE lower(later.encounterclass) = 'inpatient'
            AND later.patient = stay.patient
            AND later.start_time > stay.stop_time
            AND later.start_time <= stay.stop_time + INTERVAL 720 HOUR
    ) AS readmitted
FROM visits AS stay
WHERE lower(encounterclass) = 'inpatient'
