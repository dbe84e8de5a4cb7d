SELECT row_number() OVER (ORDER BY count(DISTINCT patient_id) DESC, hospital_name)::INTEGER
        AS position,
    hospital_name, count(DISTINCT patient_id) AS patients
FROM fact_treatment JOIN dim_hospital USING (hospital_sk)
GROUP BY hospital_name
QUALIFY position <= 10
