-- top_revenue_diagnoses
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
, g AS (SELECT diagnosis_group, count(*) AS n, coalesce(sum(net_revenue_idr), 0) AS net
        FROM ab WHERE diagnosis_group IS NOT NULL GROUP BY 1)
SELECT diagnosis_group, n::BIGINT AS admissions, net::BIGINT AS net, (CASE WHEN n > 0 THEN (sign(net) * ((2 * abs(net) + n) // (2 * n)))::DOUBLE END) AS net_per_admission
FROM g ORDER BY net DESC, diagnosis_group LIMIT 10
