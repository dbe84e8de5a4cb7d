WITH cases AS (
    SELECT *, count(*) OVER (PARTITION BY disease_sk) AS patients
    FROM (SELECT DISTINCT patient_id, disease_sk FROM fact_treatment)
)
SELECT a.disease_sk AS disease_sk_a, b.disease_sk AS disease_sk_b, count(*) AS patients_both,
    a.patients AS patients_a, b.patients AS patients_b,
    patients_both * (SELECT count(DISTINCT patient_id) FROM cases)
        / (a.patients * b.patients) AS lift
FROM cases AS a JOIN cases AS b ON a.patient_id = b.patient_id AND a.disease_sk < b.disease_sk
GROUP BY a.disease_sk, b.disease_sk, a.patients, b.patients
