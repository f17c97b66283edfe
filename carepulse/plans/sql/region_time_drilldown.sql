WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
),
bills AS (
    SELECT * FROM billing
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY billed_at DESC) = 1
),
billed AS (SELECT s.*, b.net_revenue_idr FROM stays s LEFT JOIN bills b USING (admission_id)),
placed AS (
    SELECT b.province, s.branch_id, strftime(admission_date, '%Y') AS y, strftime(admission_date, '%Y-%m') AS m,
           patient_id, doctor_id, net_revenue_idr
    FROM billed s LEFT JOIN branches b ON b.branch_id = s.branch_id
),
levels AS (
    SELECT place_level, time_level,
           CASE WHEN place_level <> 'network' THEN province END AS province, CASE WHEN place_level = 'branch' THEN branch_id END AS branch_id,
           CASE time_level WHEN 'year' THEN y WHEN 'month' THEN m END AS period, patient_id, doctor_id, net_revenue_idr
    FROM placed, (SELECT unnest(['network', 'province', 'branch']) AS place_level), (SELECT unnest(['all', 'year', 'month']) AS time_level)
)
SELECT place_level, province, branch_id, time_level, period, count(*) AS stays, count(DISTINCT patient_id) AS patients,
       count(DISTINCT doctor_id) AS doctors, coalesce(sum(net_revenue_idr), 0)::BIGINT AS net
FROM levels GROUP BY ALL
