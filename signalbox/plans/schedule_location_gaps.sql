-- with: located, schedule
WITH ends AS (
    SELECT schedule_key, 'origin' AS route_end, origin_tiploc_code AS tiploc_code FROM schedule
    UNION ALL
    SELECT schedule_key, 'destination' AS route_end, destination_tiploc_code AS tiploc_code FROM schedule
)
SELECT schedule_key, route_end, tiploc_code FROM ends
WHERE tiploc_code IS NOT NULL AND tiploc_code NOT IN (SELECT tiploc FROM located)
