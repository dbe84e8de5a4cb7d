SELECT * EXCLUDE (delivered_at, is_latest), {{record_hash}} AS record_hash
FROM ({{typed_feed}})
WHERE is_latest
UNION ALL
SELECT * EXCLUDE (ingested_at) FROM patient_raw ANTI JOIN patient_feed USING (batch_date)
