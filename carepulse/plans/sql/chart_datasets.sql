WITH stays AS (
  SELECT * FROM admissions
  QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
),
months AS (
  SELECT strftime(admission_date, '%Y-%m') AS label, count(*) AS n,
         count(*) FILTER (WHERE referral_source = 'Digital Appointment') AS digital
  FROM stays GROUP BY 1
),
diagnoses AS (
  SELECT diagnosis_group AS label, count(*) AS n FROM stays WHERE diagnosis_group IS NOT NULL
  GROUP BY 1 ORDER BY n DESC, label LIMIT 10
),
visits AS (SELECT patient_id, count(*) AS n FROM stays GROUP BY 1),
series AS (
  SELECT 'monthly_volume' AS chart, 'admissions' AS series, label, n::DOUBLE AS value, 0 AS place FROM months
  UNION ALL SELECT 'digital_trend', 'admissions', label, n, 0 FROM months
  UNION ALL SELECT 'digital_trend', 'digital_pct', label, ((2000 * digital + n) // (2 * n)) / 10.0, 0 FROM months
  UNION ALL SELECT 'admission_types', 'admissions', admission_type, count(*), -count(*) FROM stays GROUP BY 3
  UNION ALL SELECT 'referral_sources', 'admissions', referral_source, count(*), count(*) FROM stays GROUP BY 3
  UNION ALL SELECT 'room_classes', 'admissions', room_class, count(*), 0 FROM stays GROUP BY 3
  UNION ALL SELECT 'top_diagnoses', 'admissions', label, n, n FROM diagnoses
  UNION ALL
  SELECT 'visit_segments', 'patients',
         CASE WHEN n = 1 THEN '1 visit' WHEN n = 2 THEN '2 visits' WHEN n <= 5 THEN '3-5 visits' ELSE '6+ visits' END,
         count(*), -count(*)
  FROM visits GROUP BY 3
)
SELECT chart, series, row_number() OVER (PARTITION BY chart, series ORDER BY place, label) AS position, label, value,
       CASE WHEN chart IN ('admission_types', 'room_classes')
            THEN ((2000 * value::HUGEINT + sum(value::HUGEINT) OVER (PARTITION BY chart)) // (2 * sum(value::HUGEINT) OVER (PARTITION BY chart))) / 10.0
       END AS share_pct
FROM series WHERE label IS NOT NULL
ORDER BY chart, series, position
