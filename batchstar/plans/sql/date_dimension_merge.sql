WITH added AS (
    SELECT day, min(batch_date) AS added_on
    FROM (SELECT unnest([admission_date, discharge_date]) AS day, batch_date FROM patient_clean)
    WHERE day NOT IN (SELECT date_value FROM dim_date)
    GROUP BY day
)
SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT (SELECT coalesce(max(date_sk), 0) FROM dim_date)
        + row_number() OVER (ORDER BY added_on, day),
    day, isodow(day)::INTEGER, month(day)::INTEGER, quarter(day)::INTEGER, year(day)::INTEGER, true
FROM added
