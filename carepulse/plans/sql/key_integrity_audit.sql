-- key_integrity_audit
WITH used AS (
    SELECT 'admissions' AS from_table, 'patient_id' AS key_column, 'patients' AS to_table, patient_id AS k FROM admissions
    UNION ALL SELECT 'admissions', 'doctor_id', 'doctors', doctor_id FROM admissions
    UNION ALL SELECT 'admissions', 'department_id', 'departments', department_id FROM admissions
    UNION ALL SELECT 'admissions', 'branch_id', 'branches', branch_id FROM admissions
    UNION ALL SELECT 'doctors', 'department_id', 'departments', department_id FROM doctors
    UNION ALL SELECT 'billing', 'admission_id', 'admissions', admission_id FROM billing
),
known AS (
    SELECT 'patients' AS to_table, patient_id AS k FROM patients
    UNION SELECT 'doctors', doctor_id FROM doctors
    UNION SELECT 'departments', department_id FROM departments
    UNION SELECT 'branches', branch_id FROM branches
    UNION SELECT 'admissions', admission_id FROM admissions
)
SELECT u.from_table, u.key_column, u.to_table, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE u.k IS NULL)::BIGINT AS null_rows,
       count(*) FILTER (WHERE u.k IS NOT NULL AND o.k IS NULL)::BIGINT AS unmatched_rows,
       count(DISTINCT u.k) FILTER (WHERE o.k IS NULL)::BIGINT AS unmatched_keys
FROM used u LEFT JOIN known o ON u.to_table = o.to_table AND u.k = o.k
GROUP BY 1, 2, 3
