-- unpaid_bill_ageing
WITH bills AS (
    SELECT * FROM billing
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY billed_at DESC) = 1
),
stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
),
last_day AS (SELECT max(billed_at)::DATE AS d FROM bills),
open_bills AS (
    SELECT s.branch_id, b.payment_method, b.net_revenue_idr, b.out_of_pocket_idr,
           date_diff('day', b.billed_at::DATE, (SELECT d FROM last_day)) AS age_days
    FROM bills b LEFT JOIN stays s ON b.admission_id = s.admission_id
    WHERE b.payment_status IN ('Pending', 'Partial')
)
SELECT branch_id, payment_method,
       CASE WHEN age_days IS NULL THEN 'unknown' WHEN age_days <= 30 THEN '0-30' WHEN age_days <= 60 THEN '31-60'
            WHEN age_days <= 90 THEN '61-90' ELSE '91+' END AS age_bucket,
       count(*)::BIGINT AS bills, coalesce(sum(net_revenue_idr), 0)::BIGINT AS net,
       coalesce(sum(out_of_pocket_idr), 0)::BIGINT AS out_of_pocket, max(age_days)::BIGINT AS oldest_days
FROM open_bills GROUP BY ALL
