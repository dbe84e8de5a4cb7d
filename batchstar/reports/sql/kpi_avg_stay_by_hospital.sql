SELECT hospital_name, count(*) AS fact_rows, avg(stay_days) AS avg_stay_days
FROM fact_treatment JOIN dim_hospital USING (hospital_sk)
GROUP BY hospital_name
