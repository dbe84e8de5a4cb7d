WITH pairs AS (
    SELECT batch_date, delivered_at AS later,
        lag(delivered_at) OVER (PARTITION BY batch_date ORDER BY delivered_at) AS earlier
    FROM (SELECT DISTINCT batch_date, delivered_at FROM patient_feed)
)
FROM (
    SELECT batch_date, later AS delivered_at, f.* EXCLUDE (batch_date, delivered_at),
        count(*) FILTER (f.delivered_at = earlier) AS old_copies,
        count(*) FILTER (f.delivered_at = later) AS new_copies
    FROM pairs JOIN patient_feed AS f USING (batch_date)
    WHERE earlier IS NOT NULL
    GROUP BY ALL
)
WHERE old_copies <> new_copies
