WITH days AS ({{daily_admissions}})
SELECT hospital_sk, d.admission_date, d.admissions,
    sum(e.admissions) FILTER (d.admission_date - e.admission_date < 7)::BIGINT AS last_7_days,
    coalesce(sum(e.admissions) FILTER (d.admission_date - e.admission_date BETWEEN 7 AND 13), 0)
        ::BIGINT AS previous_7_days,
    sum(e.admissions) FILTER (year(d.admission_date) = year(e.admission_date))::BIGINT
        AS year_to_date
FROM days AS d JOIN days AS e USING (hospital_sk)
WHERE e.admission_date <= d.admission_date
GROUP BY hospital_sk, d.admission_date, d.admissions
