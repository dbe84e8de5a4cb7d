WITH pairs AS (
    SELECT batch_date AS newer, lag(batch_date) OVER (ORDER BY batch_date) AS older
    FROM (SELECT DISTINCT batch_date FROM patient_clean)
    QUALIFY older IS NOT NULL
)
SELECT newer AS batch_date, patient_id, older AS previous_batch_date,
    CASE WHEN o.batch_date IS NULL THEN 'added'
        WHEN n.batch_date IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(',',
        if(o.patient_name IS DISTINCT FROM n.patient_name, 'patient_name', NULL),
        if(o.age IS DISTINCT FROM n.age, 'age', NULL),
        if(o.gender IS DISTINCT FROM n.gender, 'gender', NULL),
        if(o.hospital IS DISTINCT FROM n.hospital, 'hospital', NULL),
        if(o.disease IS DISTINCT FROM n.disease, 'disease', NULL),
        if(o.admission_date IS DISTINCT FROM n.admission_date, 'admission_date', NULL),
        if(o.discharge_date IS DISTINCT FROM n.discharge_date, 'discharge_date', NULL),
        if(o.treatment_cost IS DISTINCT FROM n.treatment_cost, 'treatment_cost', NULL))
    END AS changed_columns
FROM (FROM pairs JOIN patient_clean ON batch_date = older) AS o
FULL JOIN (FROM pairs JOIN patient_clean ON batch_date = newer) AS n
    USING (newer, older, patient_id)
WHERE changed_columns IS DISTINCT FROM ''
