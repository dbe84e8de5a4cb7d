WITH known AS (
    FROM (SELECT DISTINCT valid_from AS as_of_date FROM dim_patient)
    JOIN dim_patient ON valid_from <= as_of_date AND as_of_date < valid_to
    QUALIFY patient_sk = max(patient_sk) OVER (PARTITION BY as_of_date, patient_id)
)
SELECT as_of_date, gender, count(*) AS patients, avg(age) FILTER (age BETWEEN 0 AND 120) AS avg_age
FROM known
GROUP BY ALL
