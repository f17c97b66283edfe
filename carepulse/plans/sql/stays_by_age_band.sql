-- stays_by_age_band
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
),
bills AS (
    SELECT * FROM billing
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY billed_at DESC) = 1
),
born AS (SELECT DISTINCT patient_id, birth_date FROM patients),
banded AS (
    SELECT s.branch_id, s.length_of_stay_days AS los, b.net_revenue_idr AS net,
           CASE WHEN p.birth_date IS NULL OR p.birth_date > s.admission_date THEN 'unknown'
                WHEN date_sub('year', p.birth_date, s.admission_date) < 18 THEN '0-17'
                WHEN date_sub('year', p.birth_date, s.admission_date) < 40 THEN '18-39'
                WHEN date_sub('year', p.birth_date, s.admission_date) < 65 THEN '40-64' ELSE '65+' END AS age_band
    FROM stays s LEFT JOIN bills b USING (admission_id) LEFT JOIN born p ON s.patient_id = p.patient_id
),
g AS (SELECT branch_id, age_band, count(*) AS n, sum(los) AS s, count(los) AS c, coalesce(sum(net), 0) AS net
      FROM banded GROUP BY ALL)
SELECT branch_id, age_band, n::BIGINT AS admissions,
       (CASE WHEN c > 0 THEN sign(s) * ((20 * abs(s) + c) // (2 * c)) / 10.0 END) AS avg_los, net::BIGINT AS net
FROM g
