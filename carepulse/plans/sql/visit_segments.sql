-- visit_segments
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, p AS (SELECT patient_id, count(*) AS v FROM stays GROUP BY 1),
g AS (SELECT CASE WHEN v = 1 THEN '1 visit' WHEN v = 2 THEN '2 visits' WHEN v <= 5 THEN '3-5 visits'
                  ELSE '6+ visits' END AS segment, count(*) AS n FROM p GROUP BY 1),
t AS (SELECT sum(n) AS total FROM g)
SELECT segment, n::BIGINT AS patients, (CASE WHEN total <> 0 THEN sign(n) * sign(total) * ((2000 * abs(n) + abs(total)) // (2 * abs(total))) / 10.0 END) AS share_pct FROM g, t ORDER BY n DESC
