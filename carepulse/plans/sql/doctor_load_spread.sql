-- doctor_load_spread
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, d AS (SELECT doctor_id, count(*) AS n FROM stays GROUP BY 1),
g AS (SELECT min(n) AS mn, max(n) AS mx, sum(n) AS s, count(*) AS c, stddev_samp(n) AS sd FROM d)
SELECT mn::BIGINT AS min_load, mx::BIGINT AS max_load, (CASE WHEN c > 0 THEN sign(s) * ((20 * abs(s) + c) // (2 * c)) / 10.0 END) AS avg_load,
       round(sd::DECIMAL(38, 12), 1)::DOUBLE AS stddev_load
FROM g
