WITH listed AS (
    SELECT batch_date, trim(hospital, ' ') AS hospital, patient_id, admission_date, discharge_date
    FROM patient_raw
    WHERE patient_id IS NOT NULL AND hospital IS NOT NULL AND admission_date <= batch_date
), still_in AS (
    SELECT * EXCLUDE (discharge_date) FROM listed
    EXCEPT
    SELECT * EXCLUDE (discharge_date) FROM listed WHERE discharge_date IS NOT NULL
)
SELECT batch_date, hospital, count(*) AS open_stays,
    count(*) FILTER (batch_date - admission_date > 21) AS long_stays,
    avg(batch_date - admission_date) AS avg_days_so_far
FROM still_in
GROUP BY batch_date, hospital
