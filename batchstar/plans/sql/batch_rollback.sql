WITH undone AS (SELECT max(batch_date) FROM fact_treatment)
SELECT patient_sk, patient_id, patient_name, age, gender, valid_from,
    if(p.valid_to = (FROM undone), DATE '9999-12-31', p.valid_to) AS valid_to,
    if(p.valid_to = (FROM undone), true, p.is_current) AS is_current,
    (SELECT count(*) FROM fact_treatment
        WHERE patient_sk = p.patient_sk AND batch_date <> (FROM undone)) AS fact_rows
FROM dim_patient AS p
WHERE valid_from IS DISTINCT FROM (FROM undone)
