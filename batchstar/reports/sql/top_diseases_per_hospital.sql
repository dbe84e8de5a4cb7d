WITH totals AS (
    SELECT hospital_sk, disease_sk, coalesce(sum(treatment_cost), 0)::DECIMAL(28, 2) AS total_cost
    FROM ({{latest_stays}})
    GROUP BY ALL
)
SELECT hospital_sk,
    row_number() OVER (PARTITION BY hospital_sk ORDER BY total_cost DESC, disease_sk)::INTEGER
        AS position,
    disease_sk, disease_name, total_cost,
    total_cost::DOUBLE / nullif(sum(total_cost) OVER (PARTITION BY hospital_sk), 0) AS cost_share
FROM totals LEFT JOIN dim_disease USING (disease_sk)
QUALIFY position <= 3
