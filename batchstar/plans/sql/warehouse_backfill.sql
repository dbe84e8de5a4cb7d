WITH silver AS (
    SELECT *, (coalesce(patient_name, ''), coalesce(age, -1), gender) AS state
    FROM ({{cleaned_bronze}})
), openings AS (
    FROM silver
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY patient_id ORDER BY batch_date)
), versions AS (
    SELECT patient_id, batch_date, row_number() OVER (ORDER BY batch_date, patient_id) AS patient_sk
    FROM openings
)
SELECT patient_id, batch_date, patient_sk, hospital AS hospital_name, disease AS disease_name,
    admission_date, stay_days, treatment_cost
FROM silver ASOF JOIN versions USING (patient_id, batch_date)
WHERE hospital IS NOT NULL AND disease IS NOT NULL
