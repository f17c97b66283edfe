-- branch_scorecard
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
, f AS (SELECT branch_id, count(*) AS n, count(DISTINCT patient_id) AS patients, count(DISTINCT doctor_id) AS doctors,
               sum(length_of_stay_days) AS s, count(length_of_stay_days) AS c, count(*) FILTER (WHERE admission_type = 'Emergency') AS e,
               sum(gross_charge_idr) AS gross, sum(net_revenue_idr) AS net
        FROM ab GROUP BY 1),
b AS (SELECT br.branch_id, br.branch_name, br.city, br.province, br.hospital_tier, br.bed_capacity,
             coalesce(f.n, 0) AS n, coalesce(f.patients, 0) AS patients, coalesce(f.doctors, 0) AS doctors,
             f.s, f.c, coalesce(f.e, 0) AS e, coalesce(f.gross, 0) AS gross, coalesce(f.net, 0) AS net
      FROM branches br LEFT JOIN f USING (branch_id)
      WHERE br.branch_id IS NOT NULL AND br.branch_name IS NOT NULL AND br.city IS NOT NULL
        AND br.province IS NOT NULL AND br.hospital_tier IS NOT NULL AND br.bed_capacity IS NOT NULL)
SELECT branch_id, branch_name, city, province, hospital_tier, bed_capacity, n::BIGINT AS admissions,
       patients::BIGINT AS patients, doctors::BIGINT AS doctors, (CASE WHEN c > 0 THEN sign(s) * ((20 * abs(s) + c) // (2 * c)) / 10.0 END) AS avg_los,
       e::BIGINT AS emergencies, gross::BIGINT AS gross, net::BIGINT AS net, (CASE WHEN n <> 0 THEN sign(e) * sign(n) * ((2000 * abs(e) + abs(n)) // (2 * abs(n))) / 10.0 END) AS emergency_pct,
       (CASE WHEN n > 0 THEN (sign(net) * ((2 * abs(net) + n) // (2 * n)))::DOUBLE END) AS net_per_admission,
       (CASE WHEN bed_capacity > 0 THEN ((200 * n + bed_capacity) // (2 * bed_capacity)) / 100.0 END) AS admissions_per_bed,
       dense_rank() OVER (ORDER BY net DESC)::BIGINT AS net_rank,
       dense_rank() OVER (ORDER BY n DESC)::BIGINT AS volume_rank
FROM b
