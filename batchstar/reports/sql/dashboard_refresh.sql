WITH fact_treatment AS (
    FROM main.fact_treatment QUALIFY batch_date = max(batch_date) OVER ()
), figures(kpi, label, value) AS (
    SELECT 'cost_by_disease', disease_name, total_treatment_cost FROM ({{kpi_cost_by_disease}})
    UNION ALL
    SELECT 'avg_stay_by_hospital', hospital_name, sign(sum(stay_days)) * 0.01
        * ((200 * abs(sum(stay_days)) + count(*)) // (2 * count(*)))::BIGINT
    FROM fact_treatment JOIN dim_hospital USING (hospital_sk)
    GROUP BY hospital_name
    UNION ALL
    SELECT kpi, date_value::VARCHAR, facts
    FROM ({{kpi_daily_patient_flow}}) UNPIVOT (facts FOR kpi IN (admitted, discharged))
    WHERE facts > 0
    UNION ALL
    SELECT 'top_hospitals', hospital_name, patients FROM ({{kpi_top_hospitals}})
)
SELECT kpi, label, value::DECIMAL(28, 2) AS value,
    (SELECT max(batch_date) FROM fact_treatment) AS batch_date
FROM figures
