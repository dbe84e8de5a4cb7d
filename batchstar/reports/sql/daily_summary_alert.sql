SELECT report_date, 'Rows: ' || total_rows_processed || ', Total Cost: ' || total_treatment_cost
    || ', Avg Stay: ' || avg_stay_days AS message
FROM daily_summary_report
WHERE report_date IN (SELECT batch_date FROM fact_treatment)
