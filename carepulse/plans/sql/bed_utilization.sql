-- bed_utilization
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
, f AS (SELECT branch_id, count(*) AS n, sum(length_of_stay_days) AS s, count(length_of_stay_days) AS c, coalesce(sum(net_revenue_idr), 0) AS net
        FROM ab GROUP BY 1),
b AS (SELECT br.branch_id, br.branch_name, br.hospital_tier, br.bed_capacity, br.opening_year,
             coalesce(f.n, 0) AS n, f.s, f.c, coalesce(f.s, 0) AS bed_days, f.net
      FROM branches br LEFT JOIN f USING (branch_id)
      WHERE br.branch_name IS NOT NULL AND br.hospital_tier IS NOT NULL AND br.bed_capacity IS NOT NULL
        AND br.opening_year IS NOT NULL)
SELECT branch_id, branch_name, hospital_tier, bed_capacity, opening_year, n::BIGINT AS admissions,
       (CASE WHEN c > 0 THEN sign(s) * ((20 * abs(s) + c) // (2 * c)) / 10.0 END) AS avg_los, bed_days::BIGINT AS bed_days,
       (CASE WHEN (bed_capacity * 365) <> 0 THEN sign(bed_days) * sign((bed_capacity * 365)) * ((2000 * abs(bed_days) + abs((bed_capacity * 365))) // (2 * abs((bed_capacity * 365)))) / 10.0 END) AS utilization_pct, net::BIGINT AS net,
       (CASE WHEN net IS NOT NULL AND bed_capacity > 0 THEN (sign(net) * ((2 * abs(net) + bed_capacity) // (2 * bed_capacity)))::DOUBLE END) AS net_per_bed
FROM b ORDER BY utilization_pct DESC
