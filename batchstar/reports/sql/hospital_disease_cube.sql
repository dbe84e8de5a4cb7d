SELECT ['both', 'hospital', 'disease', 'all'][grouping(hospital_name, disease_name) + 1] AS level,
    hospital_name, disease_name, count(*) AS stays, count(DISTINCT patient_id) AS patients,
    coalesce(sum(treatment_cost), 0)::DECIMAL(28, 2) AS total_cost, avg(stay_days) AS avg_stay_days
FROM ({{latest_stays}})
LEFT JOIN dim_hospital USING (hospital_sk)
LEFT JOIN dim_disease USING (disease_sk)
GROUP BY CUBE (hospital_name, disease_name)
HAVING stays > 0
