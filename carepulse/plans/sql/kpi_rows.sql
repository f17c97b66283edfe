-- kpi_rows
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, agg AS (
    SELECT count(*) AS n, count(DISTINCT patient_id) AS patients, count(DISTINCT doctor_id) AS doctors,
           count(DISTINCT branch_id) AS branches, count(DISTINCT department_id) AS departments,
           sum(length_of_stay_days) AS s, count(length_of_stay_days) AS c, count(*) FILTER (WHERE admission_type = 'Emergency') AS e
    FROM stays
), k AS (
    SELECT n::DOUBLE AS admissions, patients::DOUBLE AS patients, doctors::DOUBLE AS doctors,
           branches::DOUBLE AS branches, departments::DOUBLE AS departments,
           (CASE WHEN c > 0 THEN sign(s) * ((200 * abs(s) + c) // (2 * c)) / 100.0 END)::DOUBLE AS avg_los, e::DOUBLE AS emergencies,
           (CASE WHEN n <> 0 THEN sign(e) * sign(n) * ((20000 * abs(e) + abs(n)) // (2 * abs(n))) / 100.0 END)::DOUBLE AS emergency_pct,
           (CASE WHEN doctors > 0 THEN ((200 * n + doctors) // (2 * doctors)) / 100.0 END)::DOUBLE AS admissions_per_doctor
    FROM agg
)
SELECT metric, value FROM k UNPIVOT INCLUDE NULLS (value FOR metric IN
    (admissions, patients, doctors, branches, departments, avg_los, emergencies, emergency_pct, admissions_per_doctor))
