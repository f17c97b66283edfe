-- room_revenue_shares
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
, g AS (SELECT room_class AS label, coalesce(sum(net_revenue_idr), 0) AS value FROM ab WHERE room_class IS NOT NULL GROUP BY 1),
t AS (SELECT sum(value) AS total FROM g)
SELECT label, value::BIGINT AS value, (CASE WHEN total <> 0 THEN sign(value) * sign(total) * ((2000 * abs(value) + abs(total)) // (2 * abs(total))) / 10.0 END) AS share_pct FROM g, t
