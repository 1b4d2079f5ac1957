-- with: versions
SELECT schedule_key, train_status, power_type, seating_classes, reservations, sleeping_accomodation, train_category, origin_tiploc_code, origin_public_departure_time, origin_platform, destination_tiploc_code, destination_public_arrival_time, destination_platform, num_stops
FROM (SELECT *, row_number() OVER (PARTITION BY schedule_key ORDER BY version_time DESC, line_no DESC) AS rn
      FROM versions)
WHERE rn = 1
