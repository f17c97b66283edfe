-- revisit_gaps
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, o AS (SELECT patient_id, admission_date,
               lag(admission_date) OVER (PARTITION BY patient_id ORDER BY admission_date, admission_id) AS previous_date
        FROM stays)
SELECT patient_id, admission_date, previous_date, (admission_date - previous_date)::BIGINT AS gap_days
FROM o WHERE previous_date IS NOT NULL
