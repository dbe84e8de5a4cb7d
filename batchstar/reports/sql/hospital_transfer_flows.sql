WITH steps AS (
    SELECT *, lead(s) OVER (
        PARTITION BY patient_id ORDER BY admission_date, discharge_date, hospital_sk) AS onward
    FROM ({{dated_stays}}) AS s
)
SELECT hospital_sk AS from_hospital_sk, onward.hospital_sk AS to_hospital_sk, count(*) AS transfers,
    count(DISTINCT patient_id) AS patients,
    coalesce(sum(onward.treatment_cost), 0)::DECIMAL(28, 2) AS onward_cost
FROM steps
WHERE onward.hospital_sk <> hospital_sk AND onward.admission_date <= discharge_date + 1
GROUP BY 1, 2
