WITH openings AS (
    FROM (
        SELECT *, (coalesce(patient_name, ''), coalesce(age, -1), gender) AS state
        FROM patient_clean)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY patient_id ORDER BY batch_date)
)
SELECT row_number() OVER (ORDER BY batch_date, patient_id) AS patient_sk,
    patient_id, patient_name, age, gender, batch_date AS valid_from,
    coalesce(lead(batch_date) OVER timeline, DATE '9999-12-31') AS valid_to,
    lead(batch_date) OVER timeline IS NULL AS is_current
FROM openings
WINDOW timeline AS (PARTITION BY patient_id ORDER BY batch_date)
