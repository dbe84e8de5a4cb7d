WITH run_dates AS (
    SELECT batch_date FROM fact_treatment
    UNION
    SELECT report_date FROM daily_summary_report
    WHERE report_date > (SELECT min(batch_date) FROM fact_treatment)
)
SELECT batch_date AS report_date, {{summary_figures}}
FROM run_dates LEFT JOIN fact_treatment USING (batch_date)
GROUP BY batch_date
UNION ALL
SELECT * EXCLUDE (updated_at) FROM daily_summary_report WHERE report_date NOT IN (FROM run_dates)
