-- stay_length_mismatches
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
SELECT admission_id, admission_date, discharge_date, length_of_stay_days,
       (discharge_date - admission_date)::BIGINT AS date_gap_days
FROM stays
WHERE (discharge_date IS NOT NULL AND length_of_stay_days IS NOT NULL
       AND (discharge_date - admission_date) <> length_of_stay_days)
   OR discharge_date < admission_date
