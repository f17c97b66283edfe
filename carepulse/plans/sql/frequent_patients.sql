-- frequent_patients
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
SELECT patient_id, count(*)::BIGINT AS admissions, sum(length_of_stay_days)::BIGINT AS bed_days,
       min(admission_date) AS first_visit, max(admission_date) AS last_visit,
       count(DISTINCT diagnosis_group)::BIGINT AS diagnoses, count(DISTINCT branch_id)::BIGINT AS branches
FROM stays GROUP BY 1 ORDER BY admissions DESC, patient_id ASC LIMIT 10
