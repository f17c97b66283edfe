-- busiest_doctors
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, g AS (SELECT doctor_id, count(*) AS n, sum(length_of_stay_days) AS s, count(length_of_stay_days) AS c FROM stays GROUP BY 1)
SELECT doctor_id, n::BIGINT AS admissions, (CASE WHEN c > 0 THEN sign(s) * ((200 * abs(s) + c) // (2 * c)) / 100.0 END) AS avg_los FROM g ORDER BY n DESC, doctor_id LIMIT 10
