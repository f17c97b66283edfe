-- diagnosis_revenue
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
, g AS (SELECT diagnosis_group, count(*) AS n, sum(length_of_stay_days) AS s, count(length_of_stay_days) AS c,
               coalesce(sum(gross_charge_idr), 0) AS gross, coalesce(sum(net_revenue_idr), 0) AS net,
               coalesce(sum(insurance_covered_idr), 0) AS insured, coalesce(sum(out_of_pocket_idr), 0) AS oop
        FROM ab WHERE diagnosis_group IS NOT NULL GROUP BY 1)
SELECT diagnosis_group, n::BIGINT AS admissions, (CASE WHEN c > 0 THEN sign(s) * ((20 * abs(s) + c) // (2 * c)) / 10.0 END) AS avg_los, gross::BIGINT AS gross,
       net::BIGINT AS net, insured::BIGINT AS insured, oop::BIGINT AS out_of_pocket,
       (CASE WHEN n > 0 THEN (sign(net) * ((2 * abs(net) + n) // (2 * n)))::DOUBLE END) AS net_per_admission, (CASE WHEN n > 0 THEN (sign(gross) * ((2 * abs(gross) + n) // (2 * n)))::DOUBLE END) AS gross_per_admission,
       (CASE WHEN gross <> 0 THEN sign(insured) * sign(gross) * ((2000 * abs(insured) + abs(gross)) // (2 * abs(gross))) / 10.0 END) AS insured_pct, dense_rank() OVER (ORDER BY net DESC)::BIGINT AS net_rank
FROM g
