SELECT patient_id, batch_date, record_hash, {{record_hash}} AS expected_hash,
    if(record_hash IS NULL, 'missing', 'mismatch') AS status
FROM patient_raw
WHERE record_hash IS DISTINCT FROM expected_hash
