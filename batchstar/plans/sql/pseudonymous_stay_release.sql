WITH stays AS (
    SELECT s.*, coalesce(gender, 'U') AS gender,
        CASE WHEN age BETWEEN 0 AND 120 THEN least(age // 10 * 10, 90) END AS age_decade
    FROM ({{latest_stays}}) AS s LEFT JOIN dim_patient USING (patient_sk)
), blurred AS (
    SELECT * REPLACE (CASE WHEN count(DISTINCT patient_id)
        OVER (PARTITION BY hospital_sk, age_decade, gender) >= 5 THEN hospital_sk END AS hospital_sk)
    FROM stays
)
SELECT sha256('demo-secret|' || patient_id) AS patient_token, hospital_sk, age_decade, gender,
    disease_sk, stay_days, treatment_cost
FROM blurred
QUALIFY count(DISTINCT patient_id) OVER (PARTITION BY hospital_sk, age_decade, gender) >= 5
