-- stay_bands
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
SELECT diagnosis_group,
       count(*) FILTER (WHERE length_of_stay_days BETWEEN 1 AND 3)::BIGINT AS short_stays,
       count(*) FILTER (WHERE length_of_stay_days BETWEEN 4 AND 6)::BIGINT AS normal_stays,
       count(*) FILTER (WHERE length_of_stay_days >= 7)::BIGINT AS long_stays,
       count(*)::BIGINT AS total
FROM stays GROUP BY 1 ORDER BY long_stays DESC
