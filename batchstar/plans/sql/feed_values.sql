-- Every field of every feed record: its text unless missing, and its value as a number and a date.
WITH fields AS (
    FROM (SELECT row_number() OVER () AS record, * FROM patient_feed)
    UNPIVOT INCLUDE NULLS (raw FOR field_name IN (
        patient_id, patient_name, age, gender, hospital, disease,
        admission_date, discharge_date, treatment_cost))
)
SELECT record, batch_date, delivered_at, field_name,
    CASE WHEN raw NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN raw END AS text,
    TRY_CAST(regexp_extract(raw, '^ *([+-]?[0-9]+(\.[0-9]{1,3})?)[0-9]* *$', 1) AS DECIMAL(38, 3))
        AS number,
    CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND raw NOT LIKE '0000%'
        THEN TRY_CAST(raw AS DATE) END AS day
FROM fields
