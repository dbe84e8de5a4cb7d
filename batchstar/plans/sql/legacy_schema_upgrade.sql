FROM legacy_dim_patient
UNION ALL BY NAME
FROM dim_patient
