WITH daily AS (
    SELECT *, (coalesce(patient_name, ''), coalesce(age, -1), gender) AS state
    FROM dim_patient
    QUALIFY patient_sk = max(patient_sk) OVER (PARTITION BY patient_id, valid_from)
), survivors AS (
    FROM daily
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY patient_id ORDER BY valid_from)
)
SELECT patient_sk, patient_id, patient_name, age, gender, valid_from,
    coalesce(lead(valid_from) OVER timeline, DATE '9999-12-31') AS valid_to,
    lead(valid_from) OVER timeline IS NULL AS is_current
FROM survivors
WINDOW timeline AS (PARTITION BY patient_id ORDER BY valid_from)
