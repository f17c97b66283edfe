-- weekday_series
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
SELECT dayname(admission_date) AS day_name, (isodow(admission_date) - 1)::BIGINT AS display_order, count(*)::BIGINT AS admissions
FROM stays GROUP BY 1, 2 ORDER BY display_order
