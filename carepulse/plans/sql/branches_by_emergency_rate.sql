-- branches_by_emergency_rate
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, g AS (SELECT branch_id, count(*) AS n, count(*) FILTER (WHERE admission_type = 'Emergency') AS e FROM stays GROUP BY 1)
SELECT branch_id, n::BIGINT AS admissions, e::BIGINT AS emergencies, (CASE WHEN n <> 0 THEN sign(e) * sign(n) * ((2000 * abs(e) + abs(n)) // (2 * abs(n))) / 10.0 END) AS emergency_pct
FROM g ORDER BY emergency_pct DESC, branch_id
