-- The distinct admissions of each hospital on each day.
SELECT hospital_sk, date_value AS admission_date, count(*) AS admissions
FROM (SELECT DISTINCT patient_id, hospital_sk, admission_date_sk FROM fact_treatment)
JOIN dim_date ON date_sk = admission_date_sk
GROUP BY ALL
