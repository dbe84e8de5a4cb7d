SELECT CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 39 THEN '18-39'
        WHEN age BETWEEN 40 AND 64 THEN '40-64' WHEN age BETWEEN 65 AND 79 THEN '65-79'
        WHEN age BETWEEN 80 AND 120 THEN '80-120' ELSE 'unknown' END AS age_band,
    coalesce(gender, 'U') AS gender, count(*) AS stays, count(DISTINCT s.patient_id) AS patients,
    coalesce(sum(treatment_cost), 0)::DECIMAL(28, 2) AS total_cost, avg(treatment_cost) AS avg_cost
FROM ({{latest_stays}}) AS s LEFT JOIN dim_patient USING (patient_sk)
GROUP BY 1, 2
