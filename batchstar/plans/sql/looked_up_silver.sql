-- Every silver row with the keys that the stored dimensions have for it.
SELECT *, patient_sk IS NOT NULL AND hospital_sk IS NOT NULL AND disease_sk IS NOT NULL
    AND admission_date_sk IS NOT NULL AND discharge_date_sk IS NOT NULL AS is_resolved
FROM (
    SELECT patient_id, batch_date,
        (SELECT max(patient_sk) FROM dim_patient WHERE is_current AND patient_id = s.patient_id)
            AS patient_sk,
        (SELECT max(hospital_sk) FROM dim_hospital WHERE hospital_name = hospital) AS hospital_sk,
        (SELECT max(disease_sk) FROM dim_disease WHERE disease_name = disease) AS disease_sk,
        (SELECT max(date_sk) FROM dim_date WHERE date_value = admission_date) AS admission_date_sk,
        (SELECT max(date_sk) FROM dim_date WHERE date_value = discharge_date) AS discharge_date_sk,
        treatment_cost, stay_days
    FROM patient_clean AS s
)
