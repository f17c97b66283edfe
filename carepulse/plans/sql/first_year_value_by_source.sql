WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
),
bills AS (
    SELECT * FROM billing
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY billed_at DESC) = 1
),
billed AS (SELECT s.*, b.net_revenue_idr FROM stays s LEFT JOIN bills b USING (admission_id)),
firsts AS (
    SELECT patient_id, admission_date AS started, referral_source AS first_source FROM stays
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY admission_date, admission_id) = 1
),
years AS (
    SELECT patient_id, any_value(first_source) AS first_source, count(*) AS stays, coalesce(sum(net_revenue_idr), 0) AS net
    FROM billed JOIN firsts USING (patient_id)
    WHERE admission_date - started < 365 AND started <= (SELECT max(admission_date) FROM stays) - 365
    GROUP BY 1
)
SELECT first_source, count(*) AS patients, sum(stays)::BIGINT AS stays, sum(net)::BIGINT AS net,
       (sign(sum(net)) * ((2 * abs(sum(net)) + count(*)) // (2 * count(*))))::DOUBLE AS net_per_patient,
       ((2000 * count(*) FILTER (WHERE stays > 1) + count(*)) // (2 * count(*))) / 10.0 AS returning_pct
FROM years GROUP BY first_source
