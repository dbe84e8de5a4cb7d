SELECT patient_id, patient_sk, patient_name, age, gender, valid_from,
    count(*) OVER patient AS versions, min(valid_from) OVER patient AS first_seen
FROM dim_patient
WINDOW patient AS (PARTITION BY patient_id)
QUALIFY patient_sk = max(patient_sk) FILTER (is_current) OVER patient
