-- type_by_room
WITH stays AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
)
SELECT admission_type,
       count(*) FILTER (WHERE room_class = 'Standard')::BIGINT AS standard,
       count(*) FILTER (WHERE room_class = 'Deluxe')::BIGINT AS deluxe,
       count(*) FILTER (WHERE room_class = 'Executive')::BIGINT AS executive,
       count(*)::BIGINT AS total
FROM stays GROUP BY 1 ORDER BY total DESC
