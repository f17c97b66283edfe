-- orphan_bills
WITH bills AS (
    SELECT * FROM billing
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY billed_at DESC) = 1
)
SELECT admission_id, billed_at, net_revenue_idr, payment_status FROM bills
WHERE admission_id NOT IN (SELECT admission_id FROM admissions WHERE admission_id IS NOT NULL)
