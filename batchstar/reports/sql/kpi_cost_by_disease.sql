SELECT disease_name, count(*) AS fact_rows,
    coalesce(sum(treatment_cost), 0)::DECIMAL(28, 2) AS total_treatment_cost
FROM fact_treatment JOIN dim_disease USING (disease_sk)
GROUP BY disease_name
