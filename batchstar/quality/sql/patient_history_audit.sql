WITH checks AS (
    SELECT patient_sk, patient_id,
        valid_to < valid_from AS inverted,
        valid_to = valid_from AS zero_length,
        lead(valid_from) OVER timeline > valid_to AS gap,
        lead(valid_from) OVER timeline < valid_to AS overlap,
        is_current <> (valid_to = DATE '9999-12-31') AS flag_mismatch,
        is_current AND patient_sk < max(patient_sk) FILTER (is_current)
            OVER (PARTITION BY patient_id) AS extra_current,
        state = lag(state) OVER timeline AS no_change
    FROM (
        SELECT *, (coalesce(patient_name, ''), coalesce(age, -1), gender) AS state
        FROM dim_patient)
    WINDOW timeline AS (PARTITION BY patient_id ORDER BY valid_from, patient_sk)
)
SELECT patient_sk, issue, patient_id
FROM checks UNPIVOT (applies FOR issue IN (COLUMNS(* EXCLUDE (patient_sk, patient_id))))
WHERE applies
