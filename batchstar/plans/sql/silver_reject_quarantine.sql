SELECT * EXCLUDE (wins), CASE
    WHEN batch_date IS NULL THEN 'no_batch_date'
    WHEN patient_id IS NULL THEN 'no_patient_id'
    WHEN NOT wins THEN 'superseded'
    WHEN admission_date IS NULL THEN 'no_admission_date'
    WHEN discharge_date IS NULL THEN 'no_discharge_date' END AS reason
FROM ({{judged_bronze}})
WHERE reason IS NOT NULL
