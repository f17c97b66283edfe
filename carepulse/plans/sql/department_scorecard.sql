-- department_scorecard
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
, g AS (SELECT department_id, count(*) AS n, count(DISTINCT patient_id) AS patients,
               count(DISTINCT doctor_id) AS doctors, sum(length_of_stay_days) AS s, count(length_of_stay_days) AS c, count(*) FILTER (WHERE admission_type = 'Emergency') AS e,
               coalesce(sum(net_revenue_idr), 0) AS net
        FROM ab GROUP BY 1)
SELECT department_id, n::BIGINT AS admissions, patients::BIGINT AS patients, doctors::BIGINT AS doctors,
       (CASE WHEN c > 0 THEN sign(s) * ((20 * abs(s) + c) // (2 * c)) / 10.0 END) AS avg_los, (CASE WHEN n <> 0 THEN sign(e) * sign(n) * ((2000 * abs(e) + abs(n)) // (2 * abs(n))) / 10.0 END) AS emergency_pct, net::BIGINT AS net,
       (CASE WHEN n > 0 THEN (sign(net) * ((2 * abs(net) + n) // (2 * n)))::DOUBLE END) AS net_per_admission, dense_rank() OVER (ORDER BY net DESC)::BIGINT AS net_rank
FROM g ORDER BY net DESC
