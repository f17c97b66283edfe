-- lifetime_value_segments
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
, plv AS (
    SELECT patient_id, count(*) AS n, coalesce(sum(length_of_stay_days), 0) AS bed_days,
           min(admission_date) AS first_visit, max(admission_date) AS last_visit,
           coalesce(sum(net_revenue_idr), 0) AS net, coalesce(sum(gross_charge_idr), 0) AS gross,
           coalesce(sum(out_of_pocket_idr), 0) AS oop
    FROM ab GROUP BY 1
), seg AS (
    SELECT *, CASE WHEN n = 1 THEN 'One-time' WHEN n = 2 THEN 'Returning' WHEN n <= 5 THEN 'Loyal' ELSE 'VIP' END AS segment
    FROM plv
)
, g AS (SELECT segment, count(*) AS patients, avg(n) AS avg_visits, avg(bed_days) AS avg_bed_days,
               avg(net) AS avg_ltv, sum(net) AS net FROM seg GROUP BY 1),
t AS (SELECT sum(patients) AS tp, sum(net) AS tnet FROM g)
SELECT segment, patients::BIGINT AS patients, avg_visits::DOUBLE AS avg_visits, avg_bed_days::DOUBLE AS avg_bed_days,
       avg_ltv::DOUBLE AS avg_ltv, net::BIGINT AS net, (CASE WHEN tp <> 0 THEN sign(patients) * sign(tp) * ((2000 * abs(patients) + abs(tp)) // (2 * abs(tp))) / 10.0 END) AS share_pct,
       (CASE WHEN tnet <> 0 THEN sign(net) * sign(tnet) * ((2000 * abs(net) + abs(tnet)) // (2 * abs(tnet))) / 10.0 END) AS net_share_pct
FROM g, t ORDER BY avg_ltv DESC
