-- branch_activity
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, g AS (SELECT branch_id, count(*) AS n, sum(length_of_stay_days) AS s, count(length_of_stay_days) AS c, count(*) FILTER (WHERE admission_type = 'Emergency') AS e,
               count(DISTINCT doctor_id) AS doctors, count(DISTINCT patient_id) AS patients
        FROM stays GROUP BY 1)
SELECT branch_id, n::BIGINT AS admissions, (CASE WHEN c > 0 THEN sign(s) * ((200 * abs(s) + c) // (2 * c)) / 100.0 END) AS avg_los, e::BIGINT AS emergencies,
       (CASE WHEN n <> 0 THEN sign(e) * sign(n) * ((2000 * abs(e) + abs(n)) // (2 * abs(n))) / 10.0 END) AS emergency_pct, doctors::BIGINT AS doctors, patients::BIGINT AS patients
FROM g ORDER BY n DESC
