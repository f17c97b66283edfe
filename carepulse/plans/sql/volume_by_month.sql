-- volume_by_month
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
SELECT year(admission_date)::BIGINT AS year, month(admission_date)::BIGINT AS month,
       strftime(admission_date, '%Y-%m') AS period, count(*)::BIGINT AS admissions
FROM stays GROUP BY 1, 2, 3 ORDER BY period
