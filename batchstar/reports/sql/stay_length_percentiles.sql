SELECT hospital_sk, count(*) AS stays, quantile_cont(stay_days, 0.5) AS median_days,
    quantile_cont(stay_days, 0.9) AS p90_days, quantile_cont(stay_days, 0.99) AS p99_days,
    max(stay_days) AS max_days
FROM ({{latest_stays}})
WHERE stay_days >= 0
GROUP BY hospital_sk
