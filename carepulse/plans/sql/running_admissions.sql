-- running_admissions
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
SELECT branch_id, admission_date,
       row_number() OVER (PARTITION BY branch_id ORDER BY admission_date, admission_id)::BIGINT AS running_count
FROM stays
