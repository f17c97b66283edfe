-- patient_registry_load
WITH x AS (SELECT 1)
, r AS (SELECT DISTINCT * FROM patients),
v AS (SELECT patient_id, count(DISTINCT admission_id) AS visits FROM admissions GROUP BY 1)
SELECT r.*, coalesce(v.visits, 0)::BIGINT AS visits FROM r LEFT JOIN v USING (patient_id)
