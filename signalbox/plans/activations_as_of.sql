-- with: history
SELECT train_id, schedule_key, msg_queue_timestamp, msg_type, original_data_source, source_system_id, schedule_source, tp_origin_timestamp, schedule_type, creation_timestamp, origin_dep_timestamp, toc_id, toc, d1266_record_number, train_service_code, sched_origin_stanox, train_uid, train_call_mode, schedule_start_date, tp_origin_stanox, schedule_wtt_id, train_call_type, schedule_end_date, sched_origin_desc, lat_lon, schedule_num_stops, train_status, power_type, seating_classes, reservations, sleeping_accomodation, train_category, origin_tiploc_code, origin_description, origin_lat_lon, origin_public_departure_time, origin_platform, destination_tiploc_code, destination_description, destination_lat_lon, destination_public_arrival_time, destination_platform FROM (SELECT *, row_number() OVER (PARTITION BY train_id
                    ORDER BY rowtime DESC, "partition" DESC, "offset" DESC, pos DESC) AS rn
      FROM history WHERE rowtime <= TIMESTAMPTZ '2026-11-06 12:00:00+00')
WHERE rn = 1
