-- digital_share_by_month
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, g AS (SELECT strftime(admission_date, '%Y-%m') AS period, count(*) AS n, count(*) FILTER (WHERE referral_source = 'Digital Appointment') AS d FROM stays GROUP BY 1)
SELECT period, n::BIGINT AS admissions, d::BIGINT AS digital, (CASE WHEN n <> 0 THEN sign(d) * sign(n) * ((2000 * abs(d) + abs(n)) // (2 * abs(n))) / 10.0 END) AS digital_pct FROM g ORDER BY period
