-- stay_bands_banded
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, g AS (SELECT diagnosis_group,
               count(*) FILTER (WHERE length_of_stay_days BETWEEN 1 AND 3) AS a,
               count(*) FILTER (WHERE length_of_stay_days BETWEEN 4 AND 6) AS b,
               count(*) FILTER (WHERE length_of_stay_days >= 7) AS c,
               count(*) FILTER (WHERE length_of_stay_days IS NULL OR length_of_stay_days <= 0) AS o
        FROM stays WHERE diagnosis_group IS NOT NULL GROUP BY 1)
SELECT diagnosis_group, a::BIGINT AS short_stays, b::BIGINT AS normal_stays, c::BIGINT AS long_stays,
       o::BIGINT AS other_stays, (a + b + c)::BIGINT AS total
FROM g ORDER BY long_stays DESC
