-- referral_revenue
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
, g AS (SELECT referral_source, count(*) AS n, coalesce(sum(net_revenue_idr), 0) AS net, sum(length_of_stay_days) AS s, count(length_of_stay_days) AS c,
               count(*) FILTER (WHERE room_class = 'Executive') AS x
        FROM ab WHERE referral_source IS NOT NULL GROUP BY 1),
t AS (SELECT sum(n) AS tn, sum(net) AS tnet FROM g)
SELECT referral_source, n::BIGINT AS admissions, net::BIGINT AS net, (CASE WHEN c > 0 THEN sign(s) * ((20 * abs(s) + c) // (2 * c)) / 10.0 END) AS avg_los,
       x::BIGINT AS executive, (CASE WHEN n > 0 THEN (sign(net) * ((2 * abs(net) + n) // (2 * n)))::DOUBLE END) AS net_per_admission, (CASE WHEN n <> 0 THEN sign(x) * sign(n) * ((2000 * abs(x) + abs(n)) // (2 * abs(n))) / 10.0 END) AS executive_pct,
       (CASE WHEN tn <> 0 THEN sign(n) * sign(tn) * ((2000 * abs(n) + abs(tn)) // (2 * abs(tn))) / 10.0 END) AS share_pct, (CASE WHEN tnet <> 0 THEN sign(net) * sign(tnet) * ((2000 * abs(net) + abs(tnet)) // (2 * abs(tnet))) / 10.0 END) AS net_share_pct
FROM g, t ORDER BY net DESC
