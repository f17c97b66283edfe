-- table_shapes
WITH x AS (SELECT 1)
SELECT 'admissions' AS table_name, (SELECT count(*) FROM admissions)::BIGINT AS row_count, 13::BIGINT AS column_count
UNION ALL SELECT 'billing', (SELECT count(*) FROM billing)::BIGINT, 9
UNION ALL SELECT 'patients', (SELECT count(*) FROM patients)::BIGINT, 6
UNION ALL SELECT 'doctors', (SELECT count(*) FROM doctors)::BIGINT, 6
UNION ALL SELECT 'branches', (SELECT count(*) FROM branches)::BIGINT, 7
UNION ALL SELECT 'departments', (SELECT count(*) FROM departments)::BIGINT, 3
