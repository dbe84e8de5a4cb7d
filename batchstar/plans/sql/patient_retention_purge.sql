WITH seen(patient_id, day, layer) AS (
    SELECT patient_id, batch_date, 'bronze' FROM patient_raw
    UNION ALL SELECT patient_id, batch_date, 'silver' FROM patient_clean
    UNION ALL SELECT patient_id, valid_from, 'version' FROM dim_patient
    UNION ALL SELECT patient_id, batch_date, 'fact' FROM fact_treatment
), judged AS (
    SELECT *, max(day) OVER (PARTITION BY patient_id) AS last_seen,
        coalesce(max(day) OVER () - last_seen > 180, false) AS erased
    FROM seen
)
SELECT patient_id, last_seen, erased, count(*) FILTER (erased) AS deleted_rows,
    count(*) FILTER (NOT erased AND layer = 'bronze') AS bronze_rows,
    count(*) FILTER (NOT erased AND layer = 'silver') AS silver_rows,
    count(*) FILTER (NOT erased AND layer = 'version') AS versions,
    count(*) FILTER (NOT erased AND layer = 'fact') AS fact_rows
FROM judged
WHERE patient_id IS NOT NULL
GROUP BY ALL
