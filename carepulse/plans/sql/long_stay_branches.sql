-- long_stay_branches
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, g AS (SELECT branch_id, sum(length_of_stay_days) AS s, count(length_of_stay_days) AS c FROM stays GROUP BY 1),
overall AS (SELECT sum(length_of_stay_days) AS gs, count(length_of_stay_days) AS gc FROM stays),
d AS (SELECT branch_id, (sign(s) * ((200 * abs(s) + c) // (2 * c))) AS q, gs, gc, (sign(s) * ((200 * abs(s) + c) // (2 * c))) * gc - 100 * gs AS num, 100 * gc AS den
      FROM g, overall WHERE c > 0)
SELECT branch_id, q / 100.0 AS avg_los, (CASE WHEN gc > 0 THEN sign(gs) * ((200 * abs(gs) + gc) // (2 * gc)) / 100.0 END) AS global_avg_los, (CASE WHEN den > 0 THEN sign(num) * ((200 * abs(num) + den) // (2 * den)) / 100.0 END) AS delta
FROM d WHERE num > 0 ORDER BY delta DESC
