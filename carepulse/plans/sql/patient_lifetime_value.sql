-- patient_lifetime_value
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
SELECT patient_id, n::BIGINT AS admissions, bed_days::BIGINT AS bed_days, first_visit, last_visit,
       (last_visit - first_visit)::BIGINT AS span_days, net::BIGINT AS net, gross::BIGINT AS gross,
       oop::BIGINT AS out_of_pocket, segment
FROM seg
