SELECT hospital_sk, admission_date + night::INTEGER AS census_date,
    count(DISTINCT patient_id) AS patients
FROM (SELECT *, unnest(range(discharge_date - admission_date)) AS night FROM ({{dated_stays}}))
GROUP BY ALL
