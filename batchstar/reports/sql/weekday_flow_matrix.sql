SELECT admission_weekday, count(*) AS stays,
    count(*) FILTER (discharge_weekday = 1) AS mon, count(*) FILTER (discharge_weekday = 2) AS tue,
    count(*) FILTER (discharge_weekday = 3) AS wed, count(*) FILTER (discharge_weekday = 4) AS thu,
    count(*) FILTER (discharge_weekday = 5) AS fri, count(*) FILTER (discharge_weekday = 6) AS sat,
    count(*) FILTER (discharge_weekday = 7) AS sun, avg(stay_days) AS avg_stay_days
FROM ({{dated_stays}})
GROUP BY admission_weekday
