WITH survivors AS (
    SELECT *, (coalesce(patient_name, ''), coalesce(age, -1), gender) AS state
    FROM ({{feed_survivors}})
    WHERE is_latest
), changes AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY patient_id ORDER BY batch_date)
        AS opens
    FROM survivors
), delivered AS (
    SELECT batch_date, count(*) AS bronze_rows
    FROM patient_feed
    GROUP BY batch_date, delivered_at
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY batch_date)
)
SELECT batch_date, bronze_rows, count(patient_id) AS silver_rows,
    count(*) FILTER (opens) AS versions_opened, count(*) FILTER (is_fact) AS fact_rows,
    coalesce(sum(treatment_cost) FILTER (is_fact), 0)::DECIMAL(18, 2) AS total_treatment_cost
FROM delivered LEFT JOIN changes USING (batch_date)
GROUP BY batch_date, bronze_rows
