-- An expression: the fingerprint of a typed feed record.
sha256(concat_ws('|',
    coalesce(patient_id::VARCHAR, 'nan'), coalesce(patient_name, 'nan'),
    coalesce(age::VARCHAR, 'nan'), coalesce(gender, 'nan'),
    coalesce(hospital, 'nan'), coalesce(disease, 'nan'),
    coalesce(admission_date::VARCHAR, 'NaT'), coalesce(discharge_date::VARCHAR, 'NaT'),
    coalesce(rtrim(rtrim(treatment_cost::VARCHAR, '0'), '.'), 'nan'),
    coalesce(batch_date::VARCHAR, 'NaT')))
