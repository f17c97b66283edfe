-- fastest_returners
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, o AS (SELECT patient_id, admission_date,
               lag(admission_date) OVER (PARTITION BY patient_id ORDER BY admission_date, admission_id) AS prev
        FROM stays),
g AS (SELECT patient_id, count(*) AS r, sum(admission_date - prev) AS s, min(admission_date - prev) AS mn,
             max(admission_date - prev) AS mx
      FROM o WHERE prev IS NOT NULL GROUP BY 1)
SELECT patient_id, r::BIGINT AS revisits, (CASE WHEN r > 0 THEN sign(s) * ((20 * abs(s) + r) // (2 * r)) / 10.0 END) AS avg_gap, mn::BIGINT AS min_gap, mx::BIGINT AS max_gap
FROM g ORDER BY avg_gap ASC, patient_id ASC LIMIT 20
