-- volume_by_year
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, g AS (SELECT year(admission_date)::BIGINT AS year, count(*) AS n, sum(length_of_stay_days) AS s, count(length_of_stay_days) AS c,
               count(*) FILTER (WHERE admission_type = 'Emergency') AS e, count(*) FILTER (WHERE referral_source = 'Digital Appointment') AS d FROM stays GROUP BY 1)
SELECT year, n::BIGINT AS admissions, (CASE WHEN c > 0 THEN sign(s) * ((200 * abs(s) + c) // (2 * c)) / 100.0 END) AS avg_los, e::BIGINT AS emergencies, d::BIGINT AS digital
FROM g ORDER BY year
