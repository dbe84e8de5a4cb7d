WITH unresolved AS (
    SELECT 'hospital' AS field_name, hospital AS value, treatment_cost, batch_date
    FROM patient_clean ANTI JOIN dim_hospital ON hospital_name = hospital
    UNION ALL
    SELECT 'disease', disease, treatment_cost, batch_date
    FROM patient_clean ANTI JOIN dim_disease ON disease_name = disease
    UNION ALL
    SELECT 'admission_date', admission_date::VARCHAR, treatment_cost, batch_date
    FROM patient_clean ANTI JOIN dim_date ON date_value = admission_date
    UNION ALL
    SELECT 'discharge_date', discharge_date::VARCHAR, treatment_cost, batch_date
    FROM patient_clean ANTI JOIN dim_date ON date_value = discharge_date
)
SELECT field_name, value, count(*) AS silver_rows,
    coalesce(sum(treatment_cost), 0)::DECIMAL(28, 2) AS total_cost,
    min(batch_date) AS first_batch_date
FROM unresolved
GROUP BY field_name, value
