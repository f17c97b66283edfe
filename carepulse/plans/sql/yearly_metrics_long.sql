-- yearly_metrics_long
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
SELECT year(admission_date)::BIGINT AS year, 'admissions' AS metric, count(*)::BIGINT AS value FROM stays GROUP BY 1
UNION ALL
SELECT year(admission_date)::BIGINT, 'emergencies', count(*) FILTER (WHERE admission_type = 'Emergency')::BIGINT FROM stays GROUP BY 1
UNION ALL
SELECT year(admission_date)::BIGINT, 'digital', count(*) FILTER (WHERE referral_source = 'Digital Appointment')::BIGINT FROM stays GROUP BY 1
