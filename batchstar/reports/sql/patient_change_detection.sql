WITH latest AS (
    FROM dim_patient
    WHERE is_current
    QUALIFY patient_sk = max(patient_sk) OVER (PARTITION BY patient_id)
), compared AS (
    SELECT patient_id, batch_date, patient_sk,
        concat_ws(',',
            if(coalesce(s.patient_name, '') <> coalesce(p.patient_name, ''), 'patient_name', NULL),
            if(coalesce(s.age, -1) <> coalesce(p.age, -1), 'age', NULL),
            if(s.gender <> p.gender, 'gender', NULL)) AS changed_columns,
        s.patient_name IS DISTINCT FROM p.patient_name OR s.age IS DISTINCT FROM p.age
            OR s.gender IS DISTINCT FROM p.gender AS strictly_changed
    FROM patient_clean AS s JOIN latest AS p USING (patient_id)
)
SELECT patient_id, batch_date, patient_sk,
    CASE WHEN patient_sk IS NULL THEN 'new'
        WHEN changed_columns <> '' THEN 'changed' ELSE 'unchanged' END AS status,
    changed_columns, strictly_changed
FROM patient_clean LEFT JOIN compared USING (patient_id, batch_date)
