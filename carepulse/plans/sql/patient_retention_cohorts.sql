-- patient_retention_cohorts
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, pm AS (SELECT DISTINCT patient_id, date_trunc('month', admission_date) AS m FROM stays),
c AS (SELECT patient_id, min(m) AS cohort FROM pm GROUP BY 1),
j AS (SELECT c.cohort, date_diff('month', c.cohort, pm.m) AS k, pm.patient_id FROM pm JOIN c USING (patient_id)),
g AS (SELECT cohort, k, count(DISTINCT patient_id) AS n FROM j GROUP BY 1, 2)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_period, g.k::BIGINT AS months_since, g.n::BIGINT AS patients,
       z.n::BIGINT AS cohort_size
FROM g JOIN g z ON z.cohort = g.cohort AND z.k = 0
