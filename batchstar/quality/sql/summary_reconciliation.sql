WITH actual AS (
    SELECT batch_date, count(*) AS size, sum(treatment_cost) AS cost
    FROM fact_treatment
    GROUP BY ALL
)
SELECT coalesce(batch_date, s.report_date) AS report_date,
    coalesce(size, 0) AS fact_rows, coalesce(cost, 0)::DECIMAL(28, 2) AS fact_cost,
    total_rows_processed - fact_rows AS rows_gap,
    (total_treatment_cost - fact_cost)::DECIMAL(28, 2) AS cost_gap,
    CASE WHEN s.report_date IS NULL THEN 'not_reported'
        WHEN rows_gap = 0 AND cost_gap = 0 THEN 'ok'
        WHEN fact_rows = 0 THEN 'no_facts'
        ELSE 'differs' END AS status
FROM actual FULL JOIN daily_summary_report AS s ON s.report_date = batch_date
