-- branch_month_revenue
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
, g AS (SELECT branch_id, strftime(admission_date, '%Y-%m') AS period, count(*) AS n,
               coalesce(sum(net_revenue_idr), 0) AS net
        FROM ab GROUP BY 1, 2),
l AS (SELECT *, lag(net) OVER (PARTITION BY branch_id ORDER BY period) AS p FROM g)
SELECT branch_id, period, n::BIGINT AS admissions, net::BIGINT AS net, p::BIGINT AS previous_net,
       (CASE WHEN p <> 0 THEN sign((net - p)) * sign(p) * ((2000 * abs((net - p)) + abs(p)) // (2 * abs(p))) / 10.0 END) AS growth_pct
FROM l
