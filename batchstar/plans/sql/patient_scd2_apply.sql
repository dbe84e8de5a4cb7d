SELECT * EXCLUDE (step)
FROM ({{patient_dimension_by_step}})
WHERE step = (SELECT count(DISTINCT batch_date) FROM patient_clean)
