-- referral_by_type
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
SELECT referral_source,
       count(*) FILTER (WHERE admission_type = 'Walk-in')::BIGINT AS walk_in,
       count(*) FILTER (WHERE admission_type = 'Referral')::BIGINT AS referral,
       count(*) FILTER (WHERE admission_type = 'Follow-up')::BIGINT AS follow_up,
       count(*) FILTER (WHERE admission_type = 'Emergency')::BIGINT AS emergency,
       count(*)::BIGINT AS total
FROM stays GROUP BY 1 ORDER BY total DESC
