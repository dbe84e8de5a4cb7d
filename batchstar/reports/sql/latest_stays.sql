-- One fact per stay: its most recent listing.
FROM fact_treatment
QUALIFY row_number() OVER (
    PARTITION BY patient_id, hospital_sk, admission_date_sk
    ORDER BY batch_date DESC, treatment_fact_id DESC) = 1
