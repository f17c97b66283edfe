-- branch_volume_growth
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, g AS (SELECT branch_id, count(*) FILTER (WHERE year(admission_date) = 2024) AS b,
               count(*) FILTER (WHERE year(admission_date) = 2025) AS t
        FROM stays GROUP BY 1)
SELECT branch_id, b::BIGINT AS base_admissions, t::BIGINT AS target_admissions, (CASE WHEN b <> 0 THEN sign((t - b)) * sign(b) * ((2000 * abs((t - b)) + abs(b)) // (2 * abs(b))) / 10.0 END) AS growth_pct
FROM g WHERE b > 0 AND t > 0 ORDER BY growth_pct DESC
