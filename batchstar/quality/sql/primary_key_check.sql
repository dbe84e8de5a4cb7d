WITH tables(table_name, keys) AS (
    SELECT 'dim_patient', list(patient_sk) FROM dim_patient
    UNION ALL SELECT 'dim_hospital', list(hospital_sk) FROM dim_hospital
    UNION ALL SELECT 'dim_disease', list(disease_sk) FROM dim_disease
    UNION ALL SELECT 'dim_date', list(date_sk) FROM dim_date
    UNION ALL SELECT 'fact_treatment', list(treatment_fact_id) FROM fact_treatment
    UNION ALL SELECT 'daily_summary_report', list(epoch_ms(report_date)) FROM daily_summary_report
    UNION ALL SELECT 'legacy_dim_patient', list(patient_sk) FROM legacy_dim_patient
    UNION ALL SELECT 'legacy_dim_hospital', list(hospital_sk) FROM legacy_dim_hospital
), copies AS (
    SELECT table_name, key, count(*) AS size
    FROM (SELECT table_name, unnest(keys) AS key FROM tables)
    GROUP BY ALL
)
SELECT table_name, coalesce(sum(size), 0)::BIGINT AS total_rows,
    coalesce(sum(size) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
    count(key) FILTER (size > 1) AS repeated_keys,
    coalesce(sum(size) FILTER (key IS NOT NULL AND size > 1), 0)::BIGINT AS repeated_key_rows,
    null_key_rows = 0 AND repeated_keys = 0 AS passed
FROM (SELECT table_name FROM tables) LEFT JOIN copies USING (table_name)
GROUP BY table_name
