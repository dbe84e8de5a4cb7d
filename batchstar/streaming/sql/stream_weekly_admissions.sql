SELECT trim(hospital, ' ') AS hospital, date_trunc('week', admission_date)::DATE AS week_start,
    count(DISTINCT (patient_id, admission_date)) AS admissions, count(*) AS listings
FROM patient_raw
WHERE patient_id IS NOT NULL AND hospital IS NOT NULL AND admission_date IS NOT NULL
GROUP BY 1, 2
