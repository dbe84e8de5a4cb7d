-- Every bronze row, and whether it wins among the rows of its patient and batch.
SELECT *, row_number() OVER (
    PARTITION BY patient_id, batch_date
    ORDER BY ingested_at DESC NULLS FIRST, patient_name, age, gender, hospital, disease,
        admission_date, discharge_date, treatment_cost, record_hash) = 1 AS wins
FROM patient_raw
