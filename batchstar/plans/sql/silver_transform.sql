FROM ({{cleaned_bronze}})
UNION ALL
FROM patient_clean ANTI JOIN patient_raw USING (batch_date)
