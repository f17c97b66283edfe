-- long_stay_diagnoses
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, g AS (SELECT diagnosis_group, count(*) AS n, sum(length_of_stay_days) AS s, count(length_of_stay_days) AS c, max(length_of_stay_days) AS mx
        FROM stays GROUP BY 1),
overall AS (SELECT sum(length_of_stay_days) AS gs, count(length_of_stay_days) AS gc FROM stays),
r AS (SELECT diagnosis_group, n, mx, (sign(s) * ((200 * abs(s) + c) // (2 * c))) AS q FROM g WHERE c > 0)
SELECT diagnosis_group, n::BIGINT AS admissions, q / 100.0 AS avg_los, mx::BIGINT AS max_los
FROM r, overall WHERE q * gc > 100 * gs ORDER BY avg_los DESC
