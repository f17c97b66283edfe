-- upsell_candidates
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, g AS (SELECT referral_source, count(*) FILTER (WHERE room_class = 'Standard') AS r, count(*) AS n
        FROM stays WHERE referral_source IN ('Corporate Partner', 'Insurance Network') GROUP BY 1)
SELECT referral_source, r::BIGINT AS room_admissions, n::BIGINT AS source_admissions, (CASE WHEN n <> 0 THEN sign(r) * sign(n) * ((2000 * abs(r) + abs(n)) // (2 * abs(n))) / 10.0 END) AS room_pct
FROM g WHERE r > 0
