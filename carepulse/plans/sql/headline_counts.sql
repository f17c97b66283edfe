-- headline_counts
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
SELECT count(*)::BIGINT AS admissions,
       count(DISTINCT patient_id)::BIGINT AS patients,
       count(DISTINCT doctor_id)::BIGINT AS doctors
FROM stays
