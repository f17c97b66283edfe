-- specialty_revenue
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
, p AS (SELECT d.doctor_id, d.specialty, d.years_experience, ab.admission_id, ab.length_of_stay_days,
               ab.net_revenue_idr
        FROM doctors d LEFT JOIN ab USING (doctor_id)),
g AS (SELECT specialty, count(DISTINCT doctor_id) AS doctors, count(admission_id) AS n,
             avg(years_experience) AS avg_experience, sum(length_of_stay_days) AS s, count(length_of_stay_days) AS c,
             coalesce(sum(net_revenue_idr), 0) AS net
      FROM p WHERE specialty IS NOT NULL GROUP BY 1),
t AS (SELECT sum(net) AS tnet FROM g)
SELECT specialty, doctors::BIGINT AS doctors, n::BIGINT AS admissions, avg_experience::DOUBLE AS avg_experience,
       (CASE WHEN c > 0 THEN sign(s) * ((20 * abs(s) + c) // (2 * c)) / 10.0 END) AS avg_los, net::BIGINT AS net, (CASE WHEN n > 0 THEN (sign(net) * ((2 * abs(net) + n) // (2 * n)))::DOUBLE END) AS net_per_admission,
       (CASE WHEN tnet <> 0 THEN sign(net) * sign(tnet) * ((2000 * abs(net) + abs(tnet)) // (2 * abs(tnet))) / 10.0 END) AS net_share_pct
FROM g, t ORDER BY net DESC
