WITH feed AS (
    SELECT batch_date, delivered_at, count(*) AS n FROM patient_feed GROUP BY batch_date, delivered_at
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY batch_date)
), bronze AS (
    SELECT batch_date, max(ingested_at) AS ingested_at, count(*) AS n FROM patient_raw GROUP BY ALL
), silver AS (
    SELECT batch_date, count(*) AS n FROM patient_clean GROUP BY ALL
), facts AS (
    SELECT batch_date, max(inserted_at) AS inserted_at, count(*) AS n FROM fact_treatment GROUP BY ALL
)
SELECT batch_date, coalesce(feed.n, 0) AS feed_rows, coalesce(bronze.n, 0) AS bronze_rows,
    coalesce(silver.n, 0) AS silver_rows, coalesce(facts.n, 0) AS fact_rows,
    CASE WHEN report_date IS NOT NULL THEN 'summary' WHEN facts.n > 0 THEN 'facts'
        WHEN silver.n > 0 THEN 'silver' WHEN bronze.n > 0 THEN 'bronze' ELSE 'feed' END AS reached,
    coalesce(delivered_at > ingested_at OR ingested_at > inserted_at OR inserted_at > updated_at,
        false) AS stale,
    coalesce(batch_date - lag(batch_date) OVER (ORDER BY batch_date) - 1, 0)::INTEGER AS missed_days
FROM feed FULL JOIN bronze USING (batch_date) FULL JOIN silver USING (batch_date)
FULL JOIN facts USING (batch_date) LEFT JOIN daily_summary_report ON report_date = batch_date
WHERE batch_date <= current_date
