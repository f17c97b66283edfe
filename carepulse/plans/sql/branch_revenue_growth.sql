-- branch_revenue_growth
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
, g AS (SELECT branch_id,
               count(*) FILTER (WHERE year(admission_date) = 2024) AS bn,
               coalesce(sum(net_revenue_idr) FILTER (WHERE year(admission_date) = 2024), 0) AS bnet,
               count(*) FILTER (WHERE year(admission_date) = 2025) AS tn,
               coalesce(sum(net_revenue_idr) FILTER (WHERE year(admission_date) = 2025), 0) AS tnet
        FROM ab GROUP BY 1)
SELECT g.branch_id, bn::BIGINT AS base_admissions, bnet::BIGINT AS base_net, tn::BIGINT AS target_admissions,
       tnet::BIGINT AS target_net, (CASE WHEN bn <> 0 THEN sign((tn - bn)) * sign(bn) * ((2000 * abs((tn - bn)) + abs(bn)) // (2 * abs(bn))) / 10.0 END) AS admissions_growth_pct,
       (CASE WHEN bnet <> 0 THEN sign((tnet - bnet)) * sign(bnet) * ((2000 * abs((tnet - bnet)) + abs(bnet)) // (2 * abs(bnet))) / 10.0 END) AS net_growth_pct, br.branch_name
FROM g LEFT JOIN branches br USING (branch_id)
WHERE bn > 0 AND tn > 0 ORDER BY net_growth_pct DESC
