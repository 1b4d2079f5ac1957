-- with: enriched
SELECT
    concat_ws('/', coalesce(json_extract_string(m, '$.body.train_id'), ''), coalesce(json_extract_string(m, '$.body.planned_event_type'), ''), coalesce(json_extract_string(m, '$.body.loc_stanox'), '')) AS msg_key,
    timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.header.msg_queue_timestamp') AS BIGINT))) AS msg_queue_timestamp,
    json_extract_string(m, '$.header.msg_type') AS msg_type,
    json_extract_string(m, '$.header.original_data_source') AS original_data_source,
    json_extract_string(m, '$.header.source_system_id') AS source_system_id,
    timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.body.actual_timestamp') AS BIGINT))) AS actual_timestamp,
    json_extract_string(m, '$.body.auto_expected') AS auto_expected,
    json_extract_string(m, '$.body.correction_ind') AS correction_ind,
    json_extract_string(m, '$.body.delay_monitoring_point') AS delay_monitoring_point,
    json_extract_string(m, '$.body.direction_ind') AS direction_ind,
    json_extract_string(m, '$.body.division_code') AS division_code,
    json_extract_string(m, '$.body.event_source') AS event_source,
    json_extract_string(m, '$.body.event_type') AS event_type,
    timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.body.gbtt_timestamp') AS BIGINT))) AS gbtt_timestamp,
    CASE json_extract_string(m, '$.body.variation_status') WHEN 'ON TIME' THEN 0 WHEN 'LATE' THEN 1 WHEN 'EARLY' THEN 0 END AS late_ind,
    json_extract_string(m, '$.body.loc_stanox') AS loc_stanox,
    place_description AS mvt_description,
    place_lat_lon AS mvt_lat_lon,
    json_extract_string(m, '$.body.next_report_run_time') AS next_report_run_time,
    json_extract_string(m, '$.body.next_report_stanox') AS next_report_stanox,
    json_extract_string(m, '$.body.offroute_ind') AS offroute_ind,
    json_extract_string(m, '$.body.planned_event_type') AS planned_event_type,
    timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.body.planned_timestamp') AS BIGINT))) AS planned_timestamp,
    CASE WHEN length(json_extract_string(m, '$.body.platform')) > 0 THEN 'Platform ' || json_extract_string(m, '$.body.platform') ELSE '' END AS platform,
    json_extract_string(m, '$.body.reporting_stanox') AS reporting_stanox,
    json_extract_string(m, '$.body.route') AS route,
    json_extract_string(m, '$.body.timetable_variation') AS timetable_variation,
    json_extract_string(m, '$.body.toc_id') AS toc_id,
    toc,
    json_extract_string(m, '$.body.train_id') AS train_id,
    json_extract_string(m, '$.body.train_service_code') AS train_service_code,
    json_extract_string(m, '$.body.train_terminated') AS train_terminated,
    json_extract_string(m, '$.body.variation_status') AS variation_status,
    CASE json_extract_string(m, '$.body.variation_status') WHEN 'ON TIME' THEN 'ON TIME' WHEN 'LATE' THEN json_extract_string(m, '$.body.timetable_variation') || ' MINS LATE' WHEN 'EARLY' THEN json_extract_string(m, '$.body.timetable_variation') || ' MINS EARLY' END AS variation,
    schedule_source,
    tp_origin_timestamp,
    schedule_type,
    creation_timestamp,
    origin_dep_timestamp,
    d1266_record_number,
    train_service_code AS train_service_code_02,
    sched_origin_stanox,
    train_uid,
    train_call_mode,
    tp_origin_stanox,
    schedule_wtt_id,
    train_call_type,
    schedule_end_date,
    coalesce(schedule_key, 'no_schedule_activation_found') AS schedule_key,
    sched_origin_desc,
    schedule_num_stops,
    train_status,
    power_type,
    seating_classes,
    reservations,
    sleeping_accomodation,
    train_category,
    origin_tiploc_code,
    origin_description,
    origin_lat_lon,
    origin_public_departure_time,
    origin_platform,
    destination_tiploc_code,
    destination_description,
    destination_lat_lon,
    destination_public_arrival_time,
    destination_platform,
    ev_rowtime, ev_partition, ev_offset, ev_pos
FROM enriched WHERE json_extract_string(m, '$.header.msg_type') = '0003'
