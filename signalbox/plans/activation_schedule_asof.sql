-- with: last_versions, msgs
WITH a AS (
    SELECT "partition", "offset", pos, rowtime, json_extract_string(m, '$.body.train_id') AS train_id,
        concat_ws('/', coalesce(json_extract_string(m, '$.body.train_uid'), ''), coalesce(json_extract_string(m, '$.body.schedule_start_date'), ''),
                  coalesce(CASE json_extract_string(m, '$.body.schedule_type') WHEN 'O' THEN 'P' WHEN 'P' THEN 'O' ELSE json_extract_string(m, '$.body.schedule_type') END, '')) AS schedule_key
    FROM msgs WHERE json_extract_string(m, '$.header.msg_type') = '0001'
)
SELECT a."partition", a."offset", CAST(a.pos AS INTEGER) AS pos, a.rowtime, a.train_id, a.schedule_key,
       v.version_time, v.line_no, v.schedule_key IS NOT NULL AS matched
FROM a ASOF LEFT JOIN last_versions v ON a.schedule_key = v.schedule_key AND a.rowtime >= v.version_time
