SELECT treatment_fact_id, batch_date, f.patient_id, age, gender, hospital_name, disease_name,
    a.date_value AS admission_date, d.date_value AS discharge_date, stay_days, treatment_cost
FROM fact_treatment AS f
LEFT JOIN dim_patient USING (patient_sk)
LEFT JOIN dim_hospital USING (hospital_sk)
LEFT JOIN dim_disease USING (disease_sk)
LEFT JOIN dim_date AS a ON a.date_sk = admission_date_sk
LEFT JOIN dim_date AS d ON d.date_sk = discharge_date_sk
