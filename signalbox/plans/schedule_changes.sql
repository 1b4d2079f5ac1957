-- with: versions
WITH ordered AS (
    SELECT *, lag(version_time) OVER w AS previous_time, row_number() OVER w AS n, lag(train_status) OVER w AS prev_train_status, lag(power_type) OVER w AS prev_power_type, lag(seating_classes) OVER w AS prev_seating_classes, lag(reservations) OVER w AS prev_reservations, lag(sleeping_accomodation) OVER w AS prev_sleeping_accomodation, lag(train_category) OVER w AS prev_train_category, lag(origin_tiploc_code) OVER w AS prev_origin_tiploc_code, lag(origin_public_departure_time) OVER w AS prev_origin_public_departure_time, lag(origin_platform) OVER w AS prev_origin_platform, lag(destination_tiploc_code) OVER w AS prev_destination_tiploc_code, lag(destination_public_arrival_time) OVER w AS prev_destination_public_arrival_time, lag(destination_platform) OVER w AS prev_destination_platform, lag(num_stops) OVER w AS prev_num_stops
    FROM versions
    WINDOW w AS (PARTITION BY schedule_key ORDER BY version_time, line_no)
)
SELECT schedule_key, version_time, previous_time, changed FROM (
    SELECT schedule_key, version_time, previous_time,
           list_filter([CASE WHEN train_status IS DISTINCT FROM prev_train_status THEN 'train_status' END, CASE WHEN power_type IS DISTINCT FROM prev_power_type THEN 'power_type' END, CASE WHEN seating_classes IS DISTINCT FROM prev_seating_classes THEN 'seating_classes' END, CASE WHEN reservations IS DISTINCT FROM prev_reservations THEN 'reservations' END, CASE WHEN sleeping_accomodation IS DISTINCT FROM prev_sleeping_accomodation THEN 'sleeping_accomodation' END, CASE WHEN train_category IS DISTINCT FROM prev_train_category THEN 'train_category' END, CASE WHEN origin_tiploc_code IS DISTINCT FROM prev_origin_tiploc_code THEN 'origin_tiploc_code' END, CASE WHEN origin_public_departure_time IS DISTINCT FROM prev_origin_public_departure_time THEN 'origin_public_departure_time' END, CASE WHEN origin_platform IS DISTINCT FROM prev_origin_platform THEN 'origin_platform' END, CASE WHEN destination_tiploc_code IS DISTINCT FROM prev_destination_tiploc_code THEN 'destination_tiploc_code' END, CASE WHEN destination_public_arrival_time IS DISTINCT FROM prev_destination_public_arrival_time THEN 'destination_public_arrival_time' END, CASE WHEN destination_platform IS DISTINCT FROM prev_destination_platform THEN 'destination_platform' END, CASE WHEN num_stops IS DISTINCT FROM prev_num_stops THEN 'num_stops' END], lambda x: x IS NOT NULL) AS changed
    FROM ordered WHERE n > 1)
WHERE len(changed) > 0
