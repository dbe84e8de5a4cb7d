SELECT batch_date, patient_id, count(*) AS bronze_rows,
    count(DISTINCT (admission_date, trim(hospital, ' '))) AS visits,
    count(DISTINCT trim(patient_name, ' ')) AS distinct_names,
    min(admission_date) AS first_admission, max(admission_date) AS last_admission
FROM patient_raw
WHERE patient_id IS NOT NULL AND batch_date IS NOT NULL AND admission_date IS NOT NULL
GROUP BY batch_date, patient_id
HAVING visits >= 2
