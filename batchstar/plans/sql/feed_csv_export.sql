SELECT patient_id, nullif(patient_name, '') AS patient_name, age, nullif(gender, '') AS gender,
    nullif(hospital, '') AS hospital, nullif(disease, '') AS disease,
    admission_date, discharge_date, treatment_cost, batch_date
FROM patient_clean
