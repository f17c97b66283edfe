-- room_mix
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, g AS (SELECT room_class, count(*) AS n, sum(length_of_stay_days) AS s, count(length_of_stay_days) AS c FROM stays GROUP BY 1),
t AS (SELECT sum(n) AS total FROM g)
SELECT room_class, n::BIGINT AS admissions, (CASE WHEN total <> 0 THEN sign(n) * sign(total) * ((2000 * abs(n) + abs(total)) // (2 * abs(total))) / 10.0 END) AS share_pct, (CASE WHEN c > 0 THEN sign(s) * ((200 * abs(s) + c) // (2 * c)) / 100.0 END) AS avg_los
FROM g, t ORDER BY n DESC
