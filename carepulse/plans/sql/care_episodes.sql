-- care_episodes
WITH stays AS (
    SELECT *, greatest(admission_date, coalesce(discharge_date, admission_date)) AS ends FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
),
bills AS (
    SELECT * FROM billing
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY billed_at DESC) = 1
),
-- A day opens an episode if no earlier stay of the patient reaches to within 30 days of it.
opening AS (
    SELECT DISTINCT s.patient_id, s.admission_date AS opened FROM stays s
    WHERE NOT EXISTS (SELECT 1 FROM stays e WHERE e.patient_id = s.patient_id AND e.admission_date < s.admission_date
                      AND s.admission_date - e.ends <= 30)
),
placed AS (
    SELECT s.*, b.net_revenue_idr, (SELECT max(o.opened) FROM opening o
                                    WHERE o.patient_id = s.patient_id AND o.opened <= s.admission_date) AS opened
    FROM stays s LEFT JOIN bills b USING (admission_id)
)
SELECT patient_id, opened AS episode_start, max(ends) AS episode_end, count(*)::BIGINT AS admissions,
       coalesce(sum(length_of_stay_days), 0)::BIGINT AS bed_days, count(DISTINCT branch_id)::BIGINT AS branches,
       coalesce(sum(net_revenue_idr), 0)::BIGINT AS net
FROM placed GROUP BY patient_id, opened
