SELECT batch_date, delivered_at, field_name, count(*) AS total_rows,
    count(*) FILTER (text IS NULL) AS missing_rows,
    count(text) FILTER (CASE field_name
        WHEN 'patient_id' THEN TRY_CAST(number AS BIGINT) IS NULL
        WHEN 'age' THEN TRY_CAST(number AS INTEGER) IS NULL
        WHEN 'treatment_cost' THEN TRY_CAST(round(number, 2) AS DECIMAL(18, 2)) IS NULL
        ELSE field_name LIKE '%date' AND day IS NULL END) AS unreadable_rows,
    count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_rows,
    count(DISTINCT text) AS distinct_values, max(length(text))::INTEGER AS max_length
FROM ({{feed_values}})
GROUP BY ALL
