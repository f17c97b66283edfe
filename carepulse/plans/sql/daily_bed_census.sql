-- daily_bed_census
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
, d AS (SELECT branch_id,
               unnest(generate_series(admission_date::TIMESTAMP,
                                      (admission_date + (length_of_stay_days - 1)::INTEGER)::TIMESTAMP,
                                      INTERVAL 1 DAY))::DATE AS census_date
        FROM stays WHERE length_of_stay_days > 0)
SELECT branch_id, census_date, count(*)::BIGINT AS occupied_beds FROM d GROUP BY 1, 2
