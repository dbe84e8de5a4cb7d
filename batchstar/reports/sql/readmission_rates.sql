SELECT hospital_sk, date_trunc('month', discharge_date)::DATE AS discharge_month, count(*) AS stays,
    count(*) FILTER (returned) AS readmitted, readmitted / stays AS readmission_rate
FROM ({{readmitted_stays}})
GROUP BY 1, 2
