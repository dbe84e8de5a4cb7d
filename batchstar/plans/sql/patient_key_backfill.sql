SELECT *, false AS backfilled FROM legacy_dim_patient WHERE patient_sk IS NOT NULL
UNION ALL
SELECT (SELECT coalesce(max(patient_sk), 0) FROM legacy_dim_patient) + row_number() OVER (
        ORDER BY coalesce(patient_id, 0), coalesce(valid_from, DATE '1900-01-01'),
            patient_name, age, gender, patient_id, valid_from),
    * EXCLUDE (patient_sk), true
FROM legacy_dim_patient
WHERE patient_sk IS NULL
