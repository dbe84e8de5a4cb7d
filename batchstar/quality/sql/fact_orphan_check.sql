WITH known(key_column, key_value) AS (
    SELECT 'patient_sk', patient_sk FROM dim_patient
    UNION ALL SELECT 'hospital_sk', hospital_sk FROM dim_hospital
    UNION ALL SELECT 'disease_sk', disease_sk FROM dim_disease
    UNION ALL SELECT 'admission_date_sk', date_sk FROM dim_date
    UNION ALL SELECT 'discharge_date_sk', date_sk FROM dim_date
), used AS (
    FROM fact_treatment UNPIVOT (key_value FOR key_column IN (
        patient_sk, hospital_sk, disease_sk, admission_date_sk, discharge_date_sk))
)
SELECT treatment_fact_id, key_column, key_value, batch_date
FROM used ANTI JOIN known USING (key_column, key_value)
