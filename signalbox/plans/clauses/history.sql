-- with: act, by_stanox, last_versions, located, tocs
SELECT a.train_id, a.schedule_key, a.msg_queue_timestamp, a.msg_type, a.original_data_source,
       a.source_system_id, a.schedule_source, a.tp_origin_timestamp, a.schedule_type,
       a.creation_timestamp, a.origin_dep_timestamp, a.toc_id,
       coalesce(t.company_name, 'Unknown TOC_ID') AS toc,
       a.d1266_record_number, a.train_service_code, a.sched_origin_stanox, a.train_uid, a.train_call_mode,
       a.schedule_start_date, a.tp_origin_stanox, a.schedule_wtt_id, a.train_call_type, a.schedule_end_date,
       l.description AS sched_origin_desc, l.lat_lon AS lat_lon,
       v.num_stops AS schedule_num_stops, v.train_status, v.power_type, v.seating_classes, v.reservations,
       v.sleeping_accomodation, v.train_category, v.origin_tiploc_code,
       lo.description AS origin_description, lo.lat_lon AS origin_lat_lon,
       v.origin_public_departure_time, v.origin_platform, v.destination_tiploc_code,
       ld.description AS destination_description, ld.lat_lon AS destination_lat_lon,
       v.destination_public_arrival_time, v.destination_platform,
       a.rowtime, a."partition", a."offset", a.pos
FROM act a
ASOF JOIN last_versions v ON a.schedule_key = v.schedule_key AND a.rowtime >= v.version_time
LEFT JOIN by_stanox l ON a.sched_origin_stanox = l.stanox
LEFT JOIN located lo ON v.origin_tiploc_code = lo.tiploc
LEFT JOIN located ld ON v.destination_tiploc_code = ld.tiploc
LEFT JOIN tocs t ON a.toc_id = t.toc_id
