SELECT treatment_fact_id, patient_id, batch_date, treatment_cost,
    first_value(treatment_fact_id) OVER (
        PARTITION BY patient_id, batch_date ORDER BY patient_sk DESC, treatment_fact_id DESC
    ) AS kept_fact_id
FROM fact_treatment
QUALIFY treatment_fact_id <> kept_fact_id
