-- payment_mix
WITH bills AS (
    SELECT * FROM billing
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY billed_at DESC) = 1
)
, g AS (SELECT payment_method, payment_status, count(*) AS n, coalesce(sum(gross_charge_idr), 0) AS gross,
               coalesce(sum(net_revenue_idr), 0) AS net, coalesce(sum(out_of_pocket_idr), 0) AS oop
        FROM bills WHERE payment_method IS NOT NULL AND payment_status IS NOT NULL GROUP BY 1, 2),
t AS (SELECT sum(n) AS total FROM g)
SELECT payment_method, payment_status, n::BIGINT AS transactions, gross::BIGINT AS gross, net::BIGINT AS net,
       oop::BIGINT AS out_of_pocket, (CASE WHEN n > 0 THEN (sign(net) * ((2 * abs(net) + n) // (2 * n)))::DOUBLE END) AS net_per_transaction, (CASE WHEN total <> 0 THEN sign(n) * sign(total) * ((2000 * abs(n) + abs(total)) // (2 * abs(total))) / 10.0 END) AS share_pct
FROM g, t ORDER BY net DESC
