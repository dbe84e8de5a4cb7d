WITH marked AS (
    SELECT *, coalesce(admission_date > 1 + max(discharge_date) OVER (
        PARTITION BY patient_id ORDER BY admission_date, treatment_fact_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM ({{dated_stays}})
), numbered AS (
    SELECT *, count(*) FILTER (opens)
        OVER (PARTITION BY patient_id ORDER BY admission_date, treatment_fact_id) AS episode
    FROM marked
)
SELECT patient_id, min(admission_date) AS episode_start, max(discharge_date) AS episode_end,
    count(*) AS stays, count(DISTINCT hospital_sk) AS hospitals,
    coalesce(sum(treatment_cost), 0)::DECIMAL(28, 2) AS total_cost
FROM numbered
GROUP BY patient_id, episode
