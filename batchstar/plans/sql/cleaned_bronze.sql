-- The silver rows that bronze gives.
SELECT patient_id, trim(patient_name, ' ') AS patient_name, age,
    coalesce(nullif(regexp_extract(upper(gender), '^ *([MF]) *$', 1), ''), 'U') AS gender,
    trim(hospital, ' ') AS hospital, trim(disease, ' ') AS disease,
    admission_date, discharge_date, (discharge_date - admission_date)::INTEGER AS stay_days,
    treatment_cost, batch_date, record_hash
FROM ({{judged_bronze}})
WHERE wins AND patient_id IS NOT NULL AND batch_date IS NOT NULL
    AND admission_date IS NOT NULL AND discharge_date IS NOT NULL
