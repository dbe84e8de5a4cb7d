SELECT batch_date AS report_date, {{summary_figures}}
FROM fact_treatment
GROUP BY batch_date
