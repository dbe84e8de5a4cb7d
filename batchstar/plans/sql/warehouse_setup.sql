WITH counts AS (
    SELECT 'bronze' AS layer, 'patient_raw' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) FROM patient_raw
    UNION ALL BY NAME
    SELECT 'silver' AS layer, 'patient_clean' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) FROM patient_clean
    UNION ALL BY NAME
    SELECT 'gold' AS layer, 'dim_patient' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) FROM dim_patient
    UNION ALL BY NAME
    SELECT 'gold' AS layer, 'dim_hospital' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) FROM dim_hospital
    UNION ALL BY NAME
    SELECT 'gold' AS layer, 'dim_disease' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) FROM dim_disease
    UNION ALL BY NAME
    SELECT 'gold' AS layer, 'dim_date' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) FROM dim_date
    UNION ALL BY NAME
    SELECT 'gold' AS layer, 'fact_treatment' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) FROM fact_treatment
    UNION ALL BY NAME
    SELECT 'gold' AS layer, 'daily_summary_report' AS table_name, count(*) AS row_count,
        count(COLUMNS(*)) FROM daily_summary_report
), filled AS (
    FROM counts
    UNPIVOT (filled_count FOR column_name IN (COLUMNS(* EXCLUDE (layer, table_name, row_count))))
)
SELECT layer, table_name, column_name,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
    row_count, row_count - filled_count AS null_count
FROM filled JOIN information_schema.columns USING (table_name, column_name)
