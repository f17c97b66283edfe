-- volume_growth
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, m AS (SELECT strftime(admission_date, '%Y-%m') AS period, count(*) AS n FROM stays GROUP BY 1),
l AS (SELECT period, n, lag(n) OVER (ORDER BY period) AS p FROM m)
SELECT period, n::BIGINT AS admissions, p::BIGINT AS previous_admissions, (n - p)::BIGINT AS delta,
       (CASE WHEN p <> 0 THEN sign((n - p)) * sign(p) * ((2000 * abs((n - p)) + abs(p)) // (2 * abs(p))) / 10.0 END) AS growth_pct
FROM l ORDER BY period
