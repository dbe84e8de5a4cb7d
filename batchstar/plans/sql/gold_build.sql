WITH batches AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_date) AS step FROM patient_clean
), versions AS (
    SELECT step, patient_id, max(patient_sk) AS patient_sk,
        arg_max(valid_from, patient_sk) AS valid_from
    FROM ({{patient_dimension_by_step}})
    WHERE is_current
    GROUP BY step, patient_id
)
SELECT patient_id, batch_date, patient_sk, valid_from, hospital AS hospital_name,
    disease AS disease_name, admission_date, discharge_date, stay_days, treatment_cost
FROM batches JOIN versions USING (step, patient_id)
WHERE hospital IS NOT NULL AND disease IS NOT NULL
