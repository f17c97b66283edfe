-- Every stay and bill version holds from the end of the day it arrived on until a later day replaces it.
WITH stay_days AS (
    SELECT admission_id, branch_id, strftime(admission_date, '%Y-%m') AS period, CAST(recorded_at AS DATE) AS day
    FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id, CAST(recorded_at AS DATE) ORDER BY recorded_at DESC) = 1
), bill_days AS (
    SELECT admission_id, coalesce(net_revenue_idr, 0) AS net, CAST(billed_at AS DATE) AS day
    FROM billing
    QUALIFY row_number() OVER (PARTITION BY admission_id, CAST(billed_at AS DATE) ORDER BY billed_at DESC) = 1
), days AS (
    SELECT admission_id, day FROM stay_days UNION SELECT admission_id, day FROM bill_days
), held AS (
    SELECT days.admission_id, days.day, s.branch_id, s.period, coalesce(b.net, 0) AS net,
           lead(days.day) OVER (PARTITION BY days.admission_id ORDER BY days.day) AS until
    FROM days
    ASOF LEFT JOIN stay_days s ON days.admission_id = s.admission_id AND days.day >= s.day
    ASOF LEFT JOIN bill_days b ON days.admission_id = b.admission_id AND days.day >= b.day
), moves AS (
    SELECT day AS load_date, branch_id, period, 1 AS stays, net FROM held WHERE period IS NOT NULL
    UNION ALL
    SELECT until, branch_id, period, -1, -net FROM held WHERE period IS NOT NULL AND until IS NOT NULL
), changes AS (
    SELECT load_date, branch_id, period, sum(stays) AS stays_change, sum(net) AS net_change
    FROM moves GROUP BY ALL HAVING sum(stays) <> 0 OR sum(net) <> 0
)
SELECT load_date, branch_id, period,
       CAST(sum(stays_change) OVER so_far AS BIGINT) AS stays, CAST(stays_change AS BIGINT) AS stays_change,
       CAST(sum(net_change) OVER so_far AS BIGINT) AS net, CAST(net_change AS BIGINT) AS net_change
FROM changes
WINDOW so_far AS (PARTITION BY branch_id, period ORDER BY load_date)
