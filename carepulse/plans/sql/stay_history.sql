WITH starts AS (SELECT admission_id, min(recorded_at) AS first_at FROM admissions GROUP BY 1),
moments AS (
    SELECT admission_id, recorded_at AS valid_from FROM admissions
    UNION
    SELECT admission_id, billed_at FROM billing JOIN starts USING (admission_id) WHERE billed_at > first_at
),
versions AS (SELECT DISTINCT * FROM admissions),
bills AS (SELECT DISTINCT * FROM billing)
SELECT m.admission_id, m.valid_from, lead(m.valid_from) OVER (PARTITION BY m.admission_id ORDER BY m.valid_from) AS valid_to,
       v.patient_id, v.doctor_id, v.department_id, v.branch_id, v.admission_date, v.discharge_date, v.length_of_stay_days,
       v.admission_type, v.diagnosis_group, v.room_class, v.referral_source,
       b.gross_charge_idr, b.discount_idr, b.net_revenue_idr, b.insurance_covered_idr, b.out_of_pocket_idr,
       b.payment_method, b.payment_status
FROM moments m
ASOF JOIN versions v ON v.admission_id = m.admission_id AND v.recorded_at <= m.valid_from
ASOF LEFT JOIN bills b ON b.admission_id = m.admission_id AND b.billed_at <= m.valid_from
