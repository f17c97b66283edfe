-- patient_catchment
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
),
homes AS (
    SELECT DISTINCT patient_id,
           nullif(regexp_replace(lower(city), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '') AS patient_city
    FROM patients
),
sites AS (
    SELECT branch_id,
           nullif(regexp_replace(lower(city), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), '') AS branch_city
    FROM branches
),
placed AS (
    SELECT patient_city, branch_city
    FROM stays s LEFT JOIN homes h ON s.patient_id = h.patient_id LEFT JOIN sites b ON s.branch_id = b.branch_id
),
away AS (
    SELECT patient_city, count(*) FILTER (WHERE branch_city <> patient_city) AS n, count(branch_city) AS total
    FROM placed WHERE patient_city IS NOT NULL GROUP BY 1
)
SELECT p.patient_city, p.branch_city, count(*)::BIGINT AS admissions,
       any_value(CASE WHEN total > 0 THEN ((2000 * n + total) // (2 * total)) / 10.0 END) AS outside_pct
FROM placed p LEFT JOIN away a ON p.patient_city = a.patient_city
GROUP BY 1, 2
