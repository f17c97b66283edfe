-- revenue_kpis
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
, g AS (SELECT count(*) AS n, count(DISTINCT patient_id) AS patients, count(DISTINCT doctor_id) AS doctors,
               sum(length_of_stay_days) AS s, count(length_of_stay_days) AS c,
               coalesce(sum(gross_charge_idr), 0) AS gross, coalesce(sum(net_revenue_idr), 0) AS net,
               coalesce(sum(insurance_covered_idr), 0) AS insured, coalesce(sum(discount_idr), 0) AS discount,
               coalesce(sum(out_of_pocket_idr), 0) AS oop,
               sum(net_revenue_idr) AS ns, count(net_revenue_idr) AS nc,
               sum(gross_charge_idr) AS gs, count(gross_charge_idr) AS gc,
               count(*) FILTER (WHERE admission_type = 'Emergency') AS e, count(*) FILTER (WHERE payment_status = 'Paid') AS paid
        FROM ab)
SELECT n::BIGINT AS admissions, patients::BIGINT AS patients, doctors::BIGINT AS doctors,
       (CASE WHEN c > 0 THEN sign(s) * ((20 * abs(s) + c) // (2 * c)) / 10.0 END) AS avg_los, gross::BIGINT AS gross, net::BIGINT AS net, insured::BIGINT AS insured,
       discount::BIGINT AS discount, oop::BIGINT AS out_of_pocket,
       (CASE WHEN nc > 0 THEN (sign(ns) * ((2 * abs(ns) + nc) // (2 * nc)))::DOUBLE END) AS avg_net, (CASE WHEN gc > 0 THEN (sign(gs) * ((2 * abs(gs) + gc) // (2 * gc)))::DOUBLE END) AS avg_gross,
       (CASE WHEN n <> 0 THEN sign(e) * sign(n) * ((2000 * abs(e) + abs(n)) // (2 * abs(n))) / 10.0 END) AS emergency_pct, (CASE WHEN n <> 0 THEN sign(paid) * sign(n) * ((2000 * abs(paid) + abs(n)) // (2 * abs(n))) / 10.0 END) AS paid_pct
FROM g
