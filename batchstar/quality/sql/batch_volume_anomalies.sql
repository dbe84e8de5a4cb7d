WITH batches AS (
    SELECT batch_date, count(*) AS fact_rows, min(inserted_at) AS loaded_at
    FROM fact_treatment
    GROUP BY ALL
), compared AS (
    SELECT *,
        (batch_date - lag(batch_date) OVER (ORDER BY batch_date))::INTEGER AS days_since_previous,
        median(fact_rows) OVER (ORDER BY batch_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
            AS baseline_rows
    FROM batches
)
SELECT * EXCLUDE (loaded_at),
    CASE WHEN fact_rows < baseline_rows / 2 THEN 'low'
        WHEN fact_rows > baseline_rows * 2 THEN 'high' ELSE 'normal' END AS status,
    EXISTS (FROM batches WHERE batch_date > c.batch_date AND loaded_at < c.loaded_at) AS loaded_late
FROM compared AS c
