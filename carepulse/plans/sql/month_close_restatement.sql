-- month_close_restatement
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
),
bills AS (
    SELECT * FROM billing
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY billed_at DESC) = 1
),
months AS (SELECT DISTINCT date_trunc('month', admission_date)::DATE AS m FROM admissions),
known_stays AS (
    SELECT m, admission_id, admission_date FROM months JOIN admissions ON recorded_at < m + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY m, admission_id ORDER BY recorded_at DESC) = 1
),
known_bills AS (
    SELECT m, admission_id, net_revenue_idr FROM months JOIN billing ON billed_at < m + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY m, admission_id ORDER BY billed_at DESC) = 1
),
closed AS (
    SELECT m, count(*) AS n, coalesce(sum(net_revenue_idr), 0) AS net
    FROM known_stays LEFT JOIN known_bills USING (m, admission_id)
    WHERE date_trunc('month', admission_date) = m GROUP BY 1
),
today AS (
    SELECT date_trunc('month', admission_date)::DATE AS m, count(*) AS n, coalesce(sum(net_revenue_idr), 0) AS net
    FROM stays LEFT JOIN bills USING (admission_id) GROUP BY 1
),
both_views AS (
    SELECT m, coalesce(c.n, 0) AS cn, coalesce(t.n, 0) AS n, coalesce(c.net, 0) AS cnet, coalesce(t.net, 0) AS net
    FROM closed c FULL JOIN today t USING (m)
)
SELECT strftime(m, '%Y-%m') AS period, cn::BIGINT AS closed_admissions, n::BIGINT AS admissions,
       (n - cn)::BIGINT AS admissions_change, cnet::BIGINT AS closed_net, net::BIGINT AS net,
       (CASE WHEN cnet <> 0 THEN sign(net - cnet) * sign(cnet) * ((2000 * abs(net - cnet) + abs(cnet)) // (2 * abs(cnet))) / 10.0 END) AS net_change_pct
FROM both_views
