SELECT *, false AS backfilled
FROM legacy_dim_hospital
WHERE hospital_sk IS NOT NULL OR hospital_name IS NULL
UNION ALL
SELECT (SELECT coalesce(max(hospital_sk), 0) FROM legacy_dim_hospital)
    + row_number() OVER (ORDER BY hospital_name), hospital_name, true
FROM legacy_dim_hospital
WHERE hospital_sk IS NULL AND hospital_name IS NOT NULL
