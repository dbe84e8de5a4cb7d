WITH latest AS (
    SELECT row_number() OVER () AS line, * FROM unchecked_feed
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY batch_date)
), formats(place, date_format) AS (
    VALUES (1, 'yyyy-MM-dd'), (2, 'yyyy-MM-dd HH:mm:ss'), (3, 'MM/dd/yyyy'), (4, 'dd/MM/yyyy'),
        (5, 'yyyyMMdd')
), attempts AS (
    SELECT line, batch_date, field, text, place, date_format, [
        try_strptime(text, '%Y-%m-%d'), try_strptime(text, '%Y-%m-%d %H:%M:%S'),
        try_strptime(text, '%m/%d/%Y'), try_strptime(text, '%d/%m/%Y'), try_strptime(text, '%Y%m%d')
    ][place] AS moment
    FROM latest UNPIVOT INCLUDE NULLS (text FOR field IN (admission_date, discharge_date)), formats
), readings AS (
    SELECT *, CASE WHEN year(moment) > 0 AND regexp_replace(text, '[0-9]', '0', 'g')
        = regexp_replace(date_format, '\w', '0', 'g') THEN strftime(moment, '%Y-%m-%d') END AS iso
    FROM attempts
), chosen AS (
    SELECT batch_date, date_format FROM readings GROUP BY batch_date, date_format, place
    QUALIFY row_number() OVER (PARTITION BY batch_date ORDER BY count(iso) DESC, place) = 1
), patient_feed AS (
    SELECT * EXCLUDE (latest.admission_date, latest.discharge_date)
    FROM latest JOIN (
        SELECT line, max(iso) FILTER (field = 'admission_date') AS admission_date,
            max(iso) FILTER (field = 'discharge_date') AS discharge_date
        FROM readings SEMI JOIN chosen USING (batch_date, date_format) GROUP BY line
    ) USING (line)
)
SELECT patient_id, batch_date, date_format, admission_date, discharge_date,
    (discharge_date - admission_date)::INTEGER AS stay_days, treatment_cost
FROM ({{feed_survivors}}) JOIN chosen USING (batch_date)
WHERE is_fact
