WITH first_listings AS (
    FROM fact_treatment
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, hospital_sk, admission_date_sk
        ORDER BY batch_date, treatment_fact_id) = 1
)
SELECT hospital_sk, count(*) AS stays,
    count(*) FILTER (batch_date - date_value > 14) AS late_stays,
    avg(batch_date - date_value) AS avg_delay_days,
    max(batch_date - date_value)::INTEGER AS max_delay_days
FROM first_listings JOIN dim_date ON date_sk = discharge_date_sk
GROUP BY hospital_sk
