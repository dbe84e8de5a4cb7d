SELECT treatment_fact_id, f.patient_id, batch_date, f.patient_sk AS old_patient_sk,
    max(p.patient_sk) AS new_patient_sk
FROM fact_treatment AS f
LEFT JOIN dim_patient AS p
    ON p.patient_id = f.patient_id AND valid_from <= batch_date AND batch_date < valid_to
GROUP BY treatment_fact_id, f.patient_id, batch_date, f.patient_sk
HAVING new_patient_sk IS DISTINCT FROM old_patient_sk
