-- with: enriched
WITH reasons AS (
    SELECT canx_reason_code, arg_max(canx_reason, line_no) AS canx_reason FROM reason_rows GROUP BY canx_reason_code
)
SELECT
    timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.header.msg_queue_timestamp') AS BIGINT))) AS msg_queue_timestamp,
    json_extract_string(m, '$.header.msg_type') AS msg_type,
    json_extract_string(m, '$.header.original_data_source') AS original_data_source,
    json_extract_string(m, '$.header.source_system_id') AS source_system_id,
    json_extract_string(m, '$.body.train_file_address') AS train_file_address,
    json_extract_string(m, '$.body.train_service_code') AS train_service_code,
    json_extract_string(m, '$.body.orig_loc_stanox') AS orig_loc_stanox,
    json_extract_string(m, '$.body.toc_id') AS toc_id,
    toc,
    timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.body.dep_timestamp') AS BIGINT))) AS dep_timestamp,
    json_extract_string(m, '$.body.loc_stanox') AS loc_stanox,
    timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.body.canx_timestamp') AS BIGINT))) AS canx_timestamp,
    json_extract_string(m, '$.body.canx_reason_code') AS canx_reason_code,
    r.canx_reason AS canx_reason,
    json_extract_string(m, '$.body.train_id') AS train_id,
    timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.body.orig_loc_timestamp') AS BIGINT))) AS orig_loc_timestamp,
    json_extract_string(m, '$.body.canx_type') AS canx_type,
    place_description AS cancellation_location,
    place_lat_lon AS cancellation_lat_lon,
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
    destination_platform
FROM enriched JOIN reasons r ON json_extract_string(m, '$.body.canx_reason_code') = r.canx_reason_code
WHERE json_extract_string(m, '$.header.msg_type') = '0002'
