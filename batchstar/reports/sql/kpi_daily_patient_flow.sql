SELECT date_value, count(*) FILTER (is_admission) AS admitted,
    count(*) FILTER (NOT is_admission) AS discharged
FROM (
    SELECT admission_date_sk AS date_sk, true AS is_admission FROM fact_treatment
    UNION ALL
    SELECT discharge_date_sk, false FROM fact_treatment
) JOIN dim_date USING (date_sk)
GROUP BY date_value
