WITH RECURSIVE admissions AS (
    SELECT DISTINCT f.patient_id, hospital_sk, admission_date_sk, translate(
        regexp_replace(patient_name, '[ \t\x{A0}]', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM fact_treatment AS f JOIN dim_patient USING (patient_sk)
    WHERE name <> ''
), links AS (
    SELECT DISTINCT a.patient_id, b.patient_id AS other
    FROM admissions AS a JOIN admissions AS b USING (name, hospital_sk, admission_date_sk)
    WHERE a.patient_id <> b.patient_id
), reachable AS (
    FROM links
    UNION
    SELECT r.patient_id, l.other FROM reachable AS r JOIN links AS l ON l.patient_id = r.other
)
SELECT patient_id, min(other) AS master_patient_id, count(*) AS cluster_size
FROM reachable
GROUP BY patient_id
