-- channel_comparison
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, g AS (SELECT CASE WHEN referral_source = 'Digital Appointment' THEN 'Digital' ELSE 'Non-Digital' END AS channel,
               count(*) AS n, sum(length_of_stay_days) AS s, count(length_of_stay_days) AS c,
               count(*) FILTER (WHERE room_class = 'Executive') AS x, count(*) FILTER (WHERE admission_type = 'Emergency') AS e
        FROM stays GROUP BY 1)
SELECT channel, n::BIGINT AS admissions, (CASE WHEN c > 0 THEN sign(s) * ((200 * abs(s) + c) // (2 * c)) / 100.0 END) AS avg_los, (CASE WHEN n <> 0 THEN sign(x) * sign(n) * ((2000 * abs(x) + abs(n)) // (2 * abs(n))) / 10.0 END) AS executive_pct,
       (CASE WHEN n <> 0 THEN sign(e) * sign(n) * ((2000 * abs(e) + abs(n)) // (2 * abs(n))) / 10.0 END) AS emergency_pct
FROM g
