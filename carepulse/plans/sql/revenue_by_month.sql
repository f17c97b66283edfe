-- revenue_by_month
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
),
bills AS (
    SELECT * FROM billing
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY billed_at DESC) = 1
),
ab AS (
    SELECT s.*, b.gross_charge_idr, b.net_revenue_idr, b.insurance_covered_idr, b.discount_idr,
           b.out_of_pocket_idr, b.payment_method, b.payment_status, b.billed_at
    FROM stays s LEFT JOIN bills b USING (admission_id)
)
, g AS (SELECT strftime(admission_date, '%Y-%m') AS period, year(admission_date)::BIGINT AS year,
               month(admission_date)::BIGINT AS month, count(*) AS n,
               coalesce(sum(gross_charge_idr), 0) AS gross, coalesce(sum(net_revenue_idr), 0) AS net,
               avg(net_revenue_idr) AS avg_net
        FROM ab GROUP BY 1, 2, 3),
l AS (SELECT *, lag(net) OVER (ORDER BY period) AS p FROM g)
SELECT period, year, month, n::BIGINT AS admissions, gross::BIGINT AS gross, net::BIGINT AS net, avg_net,
       p::BIGINT AS previous_net, (CASE WHEN p <> 0 THEN sign((net - p)) * sign(p) * ((2000 * abs((net - p)) + abs(p)) // (2 * abs(p))) / 10.0 END) AS growth_pct
FROM l ORDER BY period
