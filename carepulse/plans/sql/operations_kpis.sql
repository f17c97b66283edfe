-- operations_kpis
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, agg AS (
    SELECT count(*) AS n, count(DISTINCT patient_id) AS patients, count(DISTINCT doctor_id) AS doctors,
           count(DISTINCT branch_id) AS branches, count(DISTINCT department_id) AS departments,
           sum(length_of_stay_days) AS los_sum, count(length_of_stay_days) AS los_n,
           count(*) FILTER (WHERE admission_type = 'Emergency') AS emergencies
    FROM stays
)
SELECT n::BIGINT AS admissions, patients::BIGINT AS patients, doctors::BIGINT AS doctors,
       branches::BIGINT AS branches, departments::BIGINT AS departments,
       CASE WHEN los_n > 0 THEN sign(los_sum) * ((200 * abs(los_sum) + los_n) // (2 * los_n)) / 100.0 END AS avg_los,
       emergencies::BIGINT AS emergencies,
       CASE WHEN n > 0 THEN ((20000 * emergencies + n) // (2 * n)) / 100.0 END AS emergency_pct,
       CASE WHEN doctors > 0 THEN ((200 * n + doctors) // (2 * doctors)) / 100.0 END AS admissions_per_doctor
FROM agg
