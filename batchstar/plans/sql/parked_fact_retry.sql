WITH newest AS (
    SELECT patient_id, max(patient_sk) AS newest_sk
    FROM ({{patient_scd2_apply}}) WHERE is_current GROUP BY patient_id
), placed AS (
    SELECT patient_id, batch_date, if(is_resolved, 'loaded', 'retried') AS status,
        if(is_resolved, patient_sk, newest_sk) AS patient_sk,
        hospital AS hospital_name, disease AS disease_name, admission_date, discharge_date
    FROM patient_clean JOIN ({{looked_up_silver}}) USING (patient_id, batch_date)
    JOIN newest USING (patient_id)
    WHERE hospital IS NOT NULL AND disease IS NOT NULL
)
SELECT patient_id, batch_date, coalesce(status, 'parked') AS status,
    placed.* EXCLUDE (patient_id, batch_date, status), stay_days, treatment_cost
FROM patient_clean LEFT JOIN placed USING (patient_id, batch_date)
