WITH people AS (
    FROM ({{patient_identity_clusters}})
), remaining AS (
    SELECT patient_sk FROM fact_treatment LEFT JOIN people USING (patient_id)
    QUALIFY master_patient_id IS NULL OR treatment_fact_id = max(treatment_fact_id)
        OVER (PARTITION BY master_patient_id, batch_date, hospital_sk, admission_date_sk)
), chained AS (
    SELECT *, master_patient_id IS NULL AS is_alone, lead(valid_from)
        OVER (PARTITION BY master_patient_id ORDER BY valid_from, patient_sk) AS next_from
    FROM dim_patient LEFT JOIN people USING (patient_id)
)
SELECT patient_sk, coalesce(master_patient_id, c.patient_id) AS patient_id,
    c.patient_id AS old_patient_id, valid_from,
    if(is_alone, valid_to, coalesce(next_from, DATE '9999-12-31')) AS valid_to,
    if(is_alone, is_current, next_from IS NULL) AS is_current,
    (SELECT count(*) FROM remaining WHERE patient_sk = c.patient_sk) AS fact_rows
FROM chained AS c
