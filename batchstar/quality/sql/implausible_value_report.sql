SELECT patient_id, batch_date, 'impossible_age' AS issue FROM patient_clean
WHERE age < 0 OR age > 120
UNION ALL
SELECT patient_id, batch_date, 'negative_stay' FROM patient_clean WHERE stay_days < 0
UNION ALL
SELECT patient_id, batch_date, 'overlong_stay' FROM patient_clean WHERE stay_days > 180
UNION ALL
SELECT patient_id, batch_date, 'future_discharge' FROM patient_clean
WHERE discharge_date > batch_date
UNION ALL
SELECT patient_id, batch_date, 'cost_not_positive' FROM patient_clean WHERE treatment_cost <= 0
