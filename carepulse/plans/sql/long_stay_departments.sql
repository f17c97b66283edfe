-- long_stay_departments
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, g AS (SELECT department_id, sum(length_of_stay_days) AS s, count(length_of_stay_days) AS c FROM stays GROUP BY 1),
overall AS (SELECT sum(length_of_stay_days) AS gs, count(length_of_stay_days) AS gc FROM stays),
d AS (SELECT department_id, (sign(s) * ((200 * abs(s) + c) // (2 * c))) AS q, (sign(gs) * ((200 * abs(gs) + gc) // (2 * gc))) AS qg FROM g, overall WHERE c > 0)
SELECT department_id, q / 100.0 AS avg_los, qg / 100.0 AS global_avg_los, (q - qg) / 100.0 AS delta
FROM d WHERE q > qg ORDER BY delta DESC
