-- doctor_share_of_branch
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
),
bills AS (
    SELECT * FROM billing
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY billed_at DESC) = 1
),
g AS (SELECT branch_id, doctor_id, count(*) AS n, coalesce(sum(net_revenue_idr), 0) AS net
      FROM stays LEFT JOIN bills USING (admission_id) GROUP BY 1, 2),
t AS (SELECT branch_id, sum(n) AS all_n, sum(net) AS all_net FROM g GROUP BY 1)
SELECT branch_id, doctor_id, n::BIGINT AS admissions, net::BIGINT AS net,
       ((2000 * n + all_n) // (2 * all_n)) / 10.0 AS share_pct,
       (CASE WHEN all_net <> 0 THEN sign(net) * sign(all_net) * ((2000 * abs(net) + abs(all_net)) // (2 * abs(all_net))) / 10.0 END) AS net_share_pct
FROM g JOIN t USING (branch_id) ORDER BY share_pct DESC
