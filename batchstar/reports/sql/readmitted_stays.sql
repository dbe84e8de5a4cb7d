-- The dated stays, and whether another one follows 2 to 30 days after discharge.
WITH stays AS ({{dated_stays}})
SELECT *, EXISTS (
    FROM stays AS other
    WHERE other.patient_id = s.patient_id AND other.treatment_fact_id <> s.treatment_fact_id
        AND other.admission_date - s.discharge_date BETWEEN 2 AND 30) AS returned
FROM stays AS s
