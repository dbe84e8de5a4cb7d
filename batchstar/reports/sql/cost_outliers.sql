WITH billed AS (
    FROM ({{latest_stays}}) WHERE treatment_cost > 0
), quartiles AS (
    SELECT disease_sk,
        list_sort(list(treatment_cost))[(count(*) + 3) // 4]::DECIMAL(28, 2) AS q1,
        list_sort(list(treatment_cost))[(3 * count(*) + 3) // 4]::DECIMAL(28, 2) AS q3
    FROM billed
    GROUP BY disease_sk
)
SELECT treatment_fact_id, patient_id, hospital_sk, disease_sk, treatment_cost,
    (q3 + 3 * (q3 - q1))::DECIMAL(28, 2) AS upper_fence
FROM billed JOIN quartiles USING (disease_sk)
WHERE treatment_cost > upper_fence
