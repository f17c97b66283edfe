-- doctor_emergency_rank
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, g AS (SELECT doctor_id, count(*) AS e FROM stays WHERE admission_type = 'Emergency' GROUP BY 1),
r AS (SELECT doctor_id, e, (1 + (SELECT count(*) FROM g g2 WHERE g2.e > g.e)) AS rk FROM g)
SELECT doctor_id, e::BIGINT AS emergencies, rk::BIGINT AS emergency_rank
FROM r ORDER BY e DESC, doctor_id ASC LIMIT 10
