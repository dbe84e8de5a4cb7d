WITH judged AS (
    SELECT *, CASE
        WHEN patient_id IS NULL THEN 'no_id'
        WHEN NOT wins THEN 'superseded'
        WHEN admission_date IS NULL OR discharge_date IS NULL THEN 'no_date'
        ELSE 'silver' END AS fate
    FROM ({{judged_bronze}})
)
SELECT batch_date, count(*) AS bronze_rows,
    count(*) FILTER (fate = 'no_id') AS no_id_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'no_date') AS no_date_rows,
    count(*) FILTER (fate = 'silver') AS silver_rows,
    count(*) FILTER (fate = 'silver' AND hospital IS NOT NULL AND disease IS NOT NULL) AS fact_rows,
    count(*) FILTER (fate = 'silver' AND discharge_date < admission_date) AS negative_stay_rows
FROM judged
WHERE batch_date IS NOT NULL
GROUP BY batch_date
