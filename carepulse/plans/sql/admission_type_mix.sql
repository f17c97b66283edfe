-- admission_type_mix
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, g AS (SELECT admission_type, count(*) AS n FROM stays GROUP BY 1),
t AS (SELECT sum(n) AS total FROM g)
SELECT admission_type, n::BIGINT AS admissions, (CASE WHEN total <> 0 THEN sign(n) * sign(total) * ((2000 * abs(n) + abs(total)) // (2 * abs(total))) / 10.0 END) AS share_pct
FROM g, t ORDER BY n DESC
