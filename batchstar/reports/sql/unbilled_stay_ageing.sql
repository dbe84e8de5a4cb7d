WITH stays AS (
    SELECT hospital_sk, treatment_cost IS NULL AS is_unbilled,
        (SELECT max(batch_date) FROM fact_treatment) - date_value AS waited
    FROM ({{latest_stays}}) JOIN dim_date ON date_sk = discharge_date_sk
)
SELECT hospital_sk, count(*) AS stays, count(*) FILTER (is_unbilled) AS unbilled,
    count(*) FILTER (is_unbilled AND waited > 30) AS over_30_days,
    count(*) FILTER (is_unbilled AND waited > 60) AS over_60_days,
    count(*) FILTER (is_unbilled AND waited > 90) AS over_90_days
FROM stays
GROUP BY hospital_sk
HAVING unbilled > 0
