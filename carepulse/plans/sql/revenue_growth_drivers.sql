WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
),
bills AS (
    SELECT * FROM billing
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY billed_at DESC) = 1
),
billed AS (SELECT s.*, b.net_revenue_idr FROM stays s LEFT JOIN bills b USING (admission_id)),
valued AS (
    SELECT branch_id, diagnosis_group, room_class, year(admission_date) AS y, coalesce(net_revenue_idr, 0)::DOUBLE AS net FROM billed
),
old_branch AS (SELECT branch_id, count(*) AS n0, avg(net) AS p0, sum(net) AS net0 FROM valued WHERE y = 2024 GROUP BY 1),
old_group AS (SELECT branch_id, diagnosis_group, room_class, avg(net) AS p0 FROM valued WHERE y = 2024 GROUP BY 1, 2, 3),
new_group AS (
    SELECT branch_id, diagnosis_group, room_class, count(*) AS n1, avg(net) AS p1 FROM valued WHERE y = 2025 GROUP BY 1, 2, 3
),
priced AS (
    SELECT n.branch_id, n1, p1, b.n0, b.net0, b.p0 AS mean, coalesce(g.p0, b.p0) AS p0
    FROM new_group n JOIN old_branch b USING (branch_id)
    LEFT JOIN old_group g ON g.branch_id = n.branch_id AND g.diagnosis_group IS NOT DISTINCT FROM n.diagnosis_group
                         AND g.room_class IS NOT DISTINCT FROM n.room_class
)
SELECT branch_id, round(sum(n1 * p1) - any_value(net0))::BIGINT AS net_change,
       round((sum(n1) - any_value(n0)) * any_value(mean)) AS volume_effect,
       round(sum(n1 * (p0 - mean))) AS mix_effect, round(sum(n1 * (p1 - p0))) AS price_effect
FROM priced GROUP BY 1
