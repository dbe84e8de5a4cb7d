SELECT CASE WHEN month_num IS NOT NULL THEN 'month' WHEN quarter_num IS NOT NULL THEN 'quarter'
        WHEN year_num IS NOT NULL THEN 'year' ELSE 'all' END AS level,
    year_num, quarter_num, month_num, count(*) AS stays, count(DISTINCT patient_id) AS patients,
    coalesce(sum(treatment_cost), 0)::DECIMAL(28, 2) AS total_cost
FROM ({{latest_stays}}) JOIN dim_date ON date_sk = discharge_date_sk
GROUP BY ROLLUP (year_num, quarter_num, month_num)
HAVING stays > 0
