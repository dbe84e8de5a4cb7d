-- The stays whose dates are known and in order.
SELECT s.*, a.date_value AS admission_date, d.date_value AS discharge_date,
    a.day_of_week AS admission_weekday, d.day_of_week AS discharge_weekday
FROM ({{latest_stays}}) AS s
JOIN dim_date AS a ON a.date_sk = admission_date_sk
JOIN dim_date AS d ON d.date_sk = discharge_date_sk
WHERE a.date_value <= d.date_value
