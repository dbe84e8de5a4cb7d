WITH facts AS (
    SELECT *, discharge_date - admission_date AS stay_days
    FROM ({{feed_survivors}})
    WHERE is_latest AND is_fact
)
SELECT batch_date AS report_date, {{summary_figures}}
FROM (SELECT DISTINCT batch_date FROM patient_feed) LEFT JOIN facts USING (batch_date)
GROUP BY batch_date
UNION ALL
SELECT * EXCLUDE (updated_at)
FROM daily_summary_report
WHERE report_date NOT IN (SELECT batch_date FROM patient_feed)
