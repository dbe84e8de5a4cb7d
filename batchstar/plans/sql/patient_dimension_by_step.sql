-- The patient dimension as stored (step 0) and after each silver batch, applied one at a time.
-- A row without a key keeps the recursion going while the dimension is empty.
WITH RECURSIVE batches AS (
    SELECT *, dense_rank() OVER (ORDER BY batch_date) AS step FROM patient_clean
), dimension AS (
    FROM (SELECT 0::BIGINT AS step, * FROM dim_patient UNION ALL BY NAME SELECT 0::BIGINT AS step)
    UNION ALL (
        WITH compared AS (
            SELECT d.*, b.batch_date, coalesce(d.is_current AND b.patient_id IS NOT NULL AND (
                coalesce(d.patient_name, '') <> coalesce(b.patient_name, '')
                OR coalesce(d.age, -1) <> coalesce(b.age, -1)
                OR d.gender <> b.gender), false) AS closes
            FROM dimension AS d
            LEFT JOIN batches AS b ON b.step = d.step + 1 AND b.patient_id = d.patient_id
            WHERE d.step < (SELECT max(step) FROM batches)
        ), kept AS (
            SELECT step + 1 AS step, patient_sk, patient_id, patient_name, age, gender, valid_from,
                if(closes, batch_date, valid_to) AS valid_to,
                is_current AND NOT closes AS is_current
            FROM compared
        )
        FROM kept
        UNION ALL
        SELECT step, last_key + row_number() OVER (ORDER BY patient_id),
            patient_id, patient_name, age, gender, batch_date, DATE '9999-12-31', true
        FROM batches
        JOIN (SELECT step, coalesce(max(patient_sk), 0) AS last_key FROM kept GROUP BY step)
            USING (step)
        ANTI JOIN (FROM kept WHERE is_current) USING (patient_id)
    )
)
FROM dimension WHERE patient_sk IS NOT NULL
