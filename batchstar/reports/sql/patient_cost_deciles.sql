WITH patients AS (
    SELECT patient_id, coalesce(sum(treatment_cost), 0) AS cost FROM ({{latest_stays}}) GROUP BY ALL
), ranked AS (
    SELECT cost,
        10 * (row_number() OVER (ORDER BY cost DESC, patient_id) - 1)
            // count(*) OVER () + 1 AS tenth
    FROM patients
)
SELECT tenth::INTEGER AS decile, count(*) AS patients, sum(cost)::DECIMAL(28, 2) AS total_cost,
    min(cost)::DECIMAL(28, 2) AS min_patient_cost,
    (sum(sum(cost)) OVER (ORDER BY tenth))::DOUBLE / nullif(sum(sum(cost)) OVER (), 0)
        AS cumulative_share
FROM ranked
GROUP BY tenth
