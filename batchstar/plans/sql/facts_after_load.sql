-- The fact table after loading silver, without the ids, which are free to choose for new facts.
SELECT * EXCLUDE (treatment_fact_id, inserted_at)
FROM fact_treatment ANTI JOIN patient_clean USING (batch_date)
UNION ALL BY NAME
SELECT * EXCLUDE (is_resolved) FROM ({{looked_up_silver}}) WHERE is_resolved
