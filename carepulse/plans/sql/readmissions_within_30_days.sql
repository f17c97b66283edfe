-- readmissions_within_30_days
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, d AS (SELECT s.admission_id, s.branch_id,
               EXISTS (SELECT 1 FROM stays o WHERE o.patient_id = s.patient_id AND o.admission_id <> s.admission_id
                       AND o.admission_date BETWEEN s.discharge_date AND s.discharge_date + 30) AS readmitted
        FROM stays s WHERE s.discharge_date IS NOT NULL),
g AS (SELECT branch_id, count(*) AS n, count(*) FILTER (WHERE readmitted) AS r FROM d GROUP BY 1)
SELECT branch_id, n::BIGINT AS discharges, r::BIGINT AS readmissions, (CASE WHEN n <> 0 THEN sign(r) * sign(n) * ((2000 * abs(r) + abs(n)) // (2 * abs(n))) / 10.0 END) AS readmission_pct FROM g
