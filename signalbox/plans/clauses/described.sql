-- with: smsgs
SELECT "partition", "offset", pos, rowtime,
    CASE WHEN json_type(json_extract(m, '$.CA_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.CA_MSG.msg_type') WHEN json_type(json_extract(m, '$.CB_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.CB_MSG.msg_type') WHEN json_type(json_extract(m, '$.CC_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.CC_MSG.msg_type') WHEN json_type(json_extract(m, '$.CT_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.CT_MSG.msg_type') WHEN json_type(json_extract(m, '$.SF_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.SF_MSG.msg_type') WHEN json_type(json_extract(m, '$.SG_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.SG_MSG.msg_type') WHEN json_type(json_extract(m, '$.SH_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.CH_MSG.msg_type') ELSE 'UNKNOWN MESSAGE TYPE' END AS msg_type,
    CASE WHEN json_type(json_extract(m, '$.CA_MSG')) = 'OBJECT' THEN timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.CA_MSG.time') AS BIGINT))) WHEN json_type(json_extract(m, '$.CB_MSG')) = 'OBJECT' THEN timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.CB_MSG.time') AS BIGINT))) WHEN json_type(json_extract(m, '$.CC_MSG')) = 'OBJECT' THEN timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.CC_MSG.time') AS BIGINT))) WHEN json_type(json_extract(m, '$.CT_MSG')) = 'OBJECT' THEN timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.CT_MSG.time') AS BIGINT))) WHEN json_type(json_extract(m, '$.SF_MSG')) = 'OBJECT' THEN timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.SF_MSG.time') AS BIGINT))) WHEN json_type(json_extract(m, '$.SG_MSG')) = 'OBJECT' THEN timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.SG_MSG.time') AS BIGINT))) WHEN json_type(json_extract(m, '$.SH_MSG')) = 'OBJECT' THEN timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.CH_MSG.time') AS BIGINT))) ELSE NULL END AS time,
    CASE WHEN json_type(json_extract(m, '$.CA_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.CA_MSG.area_id') WHEN json_type(json_extract(m, '$.CB_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.CB_MSG.area_id') WHEN json_type(json_extract(m, '$.CC_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.CC_MSG.area_id') WHEN json_type(json_extract(m, '$.CT_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.CT_MSG.area_id') WHEN json_type(json_extract(m, '$.SF_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.SF_MSG.area_id') WHEN json_type(json_extract(m, '$.SG_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.SG_MSG.area_id') WHEN json_type(json_extract(m, '$.SH_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.CH_MSG.area_id') ELSE NULL END AS area_id,
    CASE WHEN json_type(json_extract(m, '$.CA_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.CA_MSG.from') WHEN json_type(json_extract(m, '$.CB_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.CB_MSG.from') ELSE NULL END AS from_berth,
    CASE WHEN json_type(json_extract(m, '$.CA_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.CA_MSG.to') WHEN json_type(json_extract(m, '$.CC_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.CC_MSG.to') ELSE NULL END AS to_berth,
    CASE WHEN json_type(json_extract(m, '$.CA_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.CA_MSG.descr') WHEN json_type(json_extract(m, '$.CB_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.CB_MSG.descr') WHEN json_type(json_extract(m, '$.CC_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.CC_MSG.descr') ELSE NULL END AS description,
    CASE WHEN json_type(json_extract(m, '$.CT_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.CA_MSG.report_time') END AS report_time,
    CASE WHEN json_type(json_extract(m, '$.SF_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.SF_MSG.address') WHEN json_type(json_extract(m, '$.SG_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.SG_MSG.address') WHEN json_type(json_extract(m, '$.SH_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.SH_MSG.address') ELSE NULL END AS address,
    CASE WHEN json_type(json_extract(m, '$.SF_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.SF_MSG.data') WHEN json_type(json_extract(m, '$.SG_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.SG_MSG.data') WHEN json_type(json_extract(m, '$.SH_MSG')) = 'OBJECT' THEN json_extract_string(m, '$.SH_MSG.data') ELSE NULL END AS data
FROM smsgs
