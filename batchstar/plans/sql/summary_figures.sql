-- A select list: the summary of a group of facts. The mean is rounded in whole millionths.
count(patient_id) AS total_rows_processed,
coalesce(sum(treatment_cost), 0)::DECIMAL(18, 2) AS total_treatment_cost,
coalesce(sign(sum(stay_days)) * 0.01 * (
    ((2000000 * abs(sum(stay_days)) + count(*)) // (2 * count(*)) + 5000) // 10000)::BIGINT,
    0)::DECIMAL(18, 2) AS avg_stay_days,
count(DISTINCT patient_id) AS unique_patients
