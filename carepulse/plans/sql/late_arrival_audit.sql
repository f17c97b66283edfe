-- late_arrival_audit
WITH x AS (SELECT 1)
, r AS (SELECT branch_id, epoch_us(recorded_at) - epoch_us(admission_date::TIMESTAMP) AS delay FROM admissions),
g AS (SELECT branch_id, count(*) AS n, count(*) FILTER (WHERE delay >= 30 * 86400000000) AS late,
             max(floor(delay / 86400000000.0)) AS mx FROM r GROUP BY 1)
SELECT branch_id, n::BIGINT AS rows, late::BIGINT AS late_rows, mx::BIGINT AS max_delay_days,
       (CASE WHEN n <> 0 THEN sign(late) * sign(n) * ((2000 * abs(late) + abs(n)) // (2 * abs(n))) / 10.0 END) AS late_pct
FROM g
