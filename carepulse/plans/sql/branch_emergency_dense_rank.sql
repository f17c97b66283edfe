-- branch_emergency_dense_rank
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, g AS (SELECT branch_id, count(*) AS e FROM stays WHERE admission_type = 'Emergency' GROUP BY 1)
SELECT branch_id, e::BIGINT AS emergencies,
       (1 + (SELECT count(DISTINCT g2.e) FROM g g2 WHERE g2.e > g.e))::BIGINT AS emergency_rank
FROM g ORDER BY emergency_rank
