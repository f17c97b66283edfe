WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
),
keyed AS (
    SELECT branch_id, length_of_stay_days AS days,
           regexp_replace(lower(diagnosis_group), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS diagnosis,
           regexp_replace(lower(admission_type), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS type
    FROM stays WHERE length_of_stay_days IS NOT NULL
),
expected AS (SELECT *, avg(days) OVER (PARTITION BY diagnosis, type) AS mean FROM keyed)
SELECT branch_id, count(*) AS stays, sum(days)::BIGINT AS bed_days, sum(mean) AS expected_bed_days,
       CASE WHEN sum(mean) <> 0 THEN 100.0 * sum(days)::DOUBLE / sum(mean) END AS stay_index
FROM expected GROUP BY 1
