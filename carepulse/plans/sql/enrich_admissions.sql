-- enrich_admissions
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
SELECT *, strftime(admission_date, '%Y-%m') AS period, year(admission_date)::BIGINT AS year,
       CASE WHEN length_of_stay_days BETWEEN 1 AND 3 THEN 'short' WHEN length_of_stay_days BETWEEN 4 AND 6 THEN 'normal'
            WHEN length_of_stay_days >= 7 THEN 'long' ELSE 'other' END AS los_band,
       dayname(admission_date) AS day_name, isodow(admission_date)::BIGINT - 1 AS day_index,
       CASE WHEN referral_source = 'Digital Appointment' THEN 'Digital' ELSE 'Non-Digital' END AS channel
FROM stays
