-- with: day_trains
SELECT train_uid, run_date, stp AS stp_indicator, stops ->> '$[0].tiploc_code' AS origin_tiploc_code,
       stops ->> '$[0].public_departure' AS origin_public_departure_time,
       stops ->> '$[#-1].tiploc_code' AS destination_tiploc_code,
       stops ->> '$[#-1].public_arrival' AS destination_public_arrival_time,
       CAST(CASE WHEN json_type(stops) = 'ARRAY' THEN json_array_length(stops) END AS INTEGER) AS num_stops
FROM day_trains
