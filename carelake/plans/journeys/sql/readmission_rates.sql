SELECT
    facility,
    count(*) AS num_stays,
    count(*) FILTER (readmitted) AS num_readmitted,
    avg(readmitted::INTEGER) AS readmission_rate
FROM inpatient_stays
WHERE stop_time < TIMESTAMP '2018-12-02'
GROUP BY facility
