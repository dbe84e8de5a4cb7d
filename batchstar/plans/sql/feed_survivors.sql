-- The cleaned row that each delivery gives for each patient.
WITH winners AS (
    FROM ({{typed_feed}})
    QUALIFY row_number() OVER (
        PARTITION BY batch_date, delivered_at, patient_id
        ORDER BY patient_name, age, gender, hospital, disease,
            admission_date, discharge_date, treatment_cost) = 1
)
SELECT * REPLACE (
        trim(patient_name, ' ') AS patient_name,
        coalesce(nullif(regexp_extract(upper(gender), '^ *([MF]) *$', 1), ''), 'U') AS gender),
    hospital IS NOT NULL AND disease IS NOT NULL AS is_fact
FROM winners
WHERE patient_id IS NOT NULL AND admission_date IS NOT NULL AND discharge_date IS NOT NULL
