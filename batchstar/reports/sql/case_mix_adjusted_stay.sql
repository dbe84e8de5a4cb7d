WITH stays AS (
    SELECT *, avg(stay_days) OVER (PARTITION BY disease_sk) AS expected
    FROM ({{latest_stays}})
    WHERE stay_days >= 0
)
SELECT hospital_sk, hospital_name, count(*) AS stays, sum(stay_days)::BIGINT AS observed_days,
    sum(expected) AS expected_days, observed_days / nullif(expected_days, 0) AS stay_ratio
FROM stays LEFT JOIN dim_hospital USING (hospital_sk)
GROUP BY hospital_sk, hospital_name
