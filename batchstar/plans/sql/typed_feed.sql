-- Every feed record with its fields typed.
SELECT
    max(TRY_CAST(number AS BIGINT)) FILTER (field_name = 'patient_id') AS patient_id,
    max(text) FILTER (field_name = 'patient_name') AS patient_name,
    max(TRY_CAST(number AS INTEGER)) FILTER (field_name = 'age') AS age,
    max(text) FILTER (field_name = 'gender') AS gender,
    max(text) FILTER (field_name = 'hospital') AS hospital,
    max(text) FILTER (field_name = 'disease') AS disease,
    max(day) FILTER (field_name = 'admission_date') AS admission_date,
    max(day) FILTER (field_name = 'discharge_date') AS discharge_date,
    max(TRY_CAST(round(number, 2) AS DECIMAL(18, 2))) FILTER (field_name = 'treatment_cost')
        AS treatment_cost,
    batch_date, delivered_at,
    delivered_at = max(delivered_at) OVER (PARTITION BY batch_date) AS is_latest
FROM ({{feed_values}})
GROUP BY record, batch_date, delivered_at
