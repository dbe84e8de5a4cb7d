WITH members AS (
    SELECT 'hospital' AS dimension, hospital_sk AS member_sk, hospital_name AS member_name
    FROM dim_hospital
    UNION ALL
    SELECT 'disease', disease_sk, disease_name FROM dim_disease
), seen AS (
    SELECT 'hospital' AS dimension, hospital AS member_name, batch_date FROM patient_clean
    UNION
    SELECT 'disease', disease, batch_date FROM patient_clean
), added AS (
    FROM seen ANTI JOIN members USING (dimension, member_name)
    QUALIFY member_name IS NULL
        OR batch_date = min(batch_date) OVER (PARTITION BY dimension, member_name)
)
SELECT *, NULL::DATE AS added_on FROM members
UNION ALL
SELECT dimension,
    (SELECT coalesce(max(member_sk), 0) FROM members WHERE dimension = added.dimension)
        + row_number() OVER (PARTITION BY dimension ORDER BY batch_date, member_name),
    member_name, batch_date
FROM added
