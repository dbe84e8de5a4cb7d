WITH RECURSIVE deliveries AS (
    SELECT batch_date, delivered_at, count(*) AS records,
        count(*) FILTER (patient_id IS NOT NULL AND admission_date IS NOT NULL
            AND discharge_date IS NOT NULL) AS usable_records,
        row_number() OVER (ORDER BY delivered_at, batch_date) AS turn
    FROM ({{typed_feed}})
    GROUP BY batch_date, delivered_at
), judged(turn, baseline_records, verdict, accepted) AS (
    SELECT 0::BIGINT, NULL::DOUBLE, '', []::STRUCT(day DATE, usable BIGINT)[]
    UNION ALL
    SELECT d.turn,
        greatest(list_median([a.usable FOR a IN accepted[1:7]]),
            [a.usable FOR a IN accepted IF a.day = batch_date][1]) AS baseline,
        CASE WHEN usable_records = 0 THEN 'unusable' WHEN 2 * usable_records < baseline THEN 'short'
            WHEN batch_date < accepted[1].day THEN 'late' ELSE 'ok' END AS outcome,
        CASE WHEN outcome IN ('unusable', 'short') THEN accepted ELSE list_reverse_sort(list_append(
            [a FOR a IN accepted IF a.day <> batch_date], {day: batch_date, usable: usable_records}))
        END
    FROM judged AS j JOIN deliveries AS d ON d.turn = j.turn + 1
)
SELECT * EXCLUDE (turn, accepted) FROM deliveries JOIN judged USING (turn)
