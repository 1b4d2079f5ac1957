-- with: msgs
SELECT "partition", "offset", pos, rowtime,
    coalesce(json_extract_string(m, '$.body.train_id'), 'No ID') AS train_id,
    concat_ws('/', coalesce(json_extract_string(m, '$.body.train_uid'), ''), coalesce(json_extract_string(m, '$.body.schedule_start_date'), ''),
              coalesce(CASE json_extract_string(m, '$.body.schedule_type') WHEN 'O' THEN 'P' WHEN 'P' THEN 'O' ELSE json_extract_string(m, '$.body.schedule_type') END, '')) AS schedule_key,
    timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.header.msg_queue_timestamp') AS BIGINT))) AS msg_queue_timestamp,
    json_extract_string(m, '$.header.msg_type') AS msg_type,
    json_extract_string(m, '$.header.original_data_source') AS original_data_source,
    json_extract_string(m, '$.header.source_system_id') AS source_system_id,
    json_extract_string(m, '$.body.schedule_source') AS schedule_source,
    TRY_CAST(try_strptime(json_extract_string(m, '$.body.tp_origin_timestamp'), '%Y-%m-%d') AS DATE) AS tp_origin_timestamp,
    CASE json_extract_string(m, '$.body.schedule_source') WHEN 'O' THEN 'P' WHEN 'P' THEN 'O' ELSE json_extract_string(m, '$.body.schedule_source') END AS schedule_type,
    timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.body.creation_timestamp') AS BIGINT))) AS creation_timestamp,
    timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.body.origin_dep_timestamp') AS BIGINT))) AS origin_dep_timestamp,
    json_extract_string(m, '$.body.toc_id') AS toc_id,
    json_extract_string(m, '$.body.d1266_record_number') AS d1266_record_number,
    json_extract_string(m, '$.body.train_service_code') AS train_service_code,
    json_extract_string(m, '$.body.sched_origin_stanox') AS sched_origin_stanox,
    json_extract_string(m, '$.body.train_uid') AS train_uid,
    json_extract_string(m, '$.body.train_call_mode') AS train_call_mode,
    TRY_CAST(try_strptime(json_extract_string(m, '$.body.schedule_start_date'), '%Y-%m-%d') AS DATE) AS schedule_start_date,
    json_extract_string(m, '$.body.tp_origin_stanox') AS tp_origin_stanox,
    json_extract_string(m, '$.body.schedule_wtt_id') AS schedule_wtt_id,
    json_extract_string(m, '$.body.train_call_type') AS train_call_type,
    TRY_CAST(try_strptime(json_extract_string(m, '$.body.schedule_end_date'), '%Y-%m-%d') AS DATE) AS schedule_end_date
FROM msgs WHERE json_extract_string(m, '$.header.msg_type') = '0001'
