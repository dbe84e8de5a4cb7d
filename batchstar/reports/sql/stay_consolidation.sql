WITH stays AS (
    SELECT patient_id, hospital_sk, admission_date_sk,
        list(f ORDER BY batch_date, treatment_fact_id) AS listings,
        list(treatment_cost ORDER BY batch_date, treatment_fact_id)
            FILTER (treatment_cost IS NOT NULL) AS costs
    FROM fact_treatment AS f
    GROUP BY ALL
)
SELECT patient_id, hospital_sk, admission_date_sk,
    listings[1].batch_date AS first_batch_date, listings[-1].batch_date AS last_batch_date,
    len(listings) AS fact_rows, listings[-1].disease_sk AS disease_sk,
    listings[-1].stay_days AS stay_days, listings[-1].treatment_cost AS treatment_cost,
    costs[1] AS first_cost,
    coalesce(len([i FOR i IN range(1, len(costs)) IF costs[i] <> costs[i + 1]]), 0)
        AS cost_revisions
FROM stays
