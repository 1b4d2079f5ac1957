-- with: msgs
WITH s AS (
    SELECT json_extract_string(m, '$.body.train_id') AS train_id, json_extract_string(m, '$.header.msg_type') = '0003' AS is_report,
           timezone('UTC', epoch_ms(TRY_CAST(CASE json_extract_string(m, '$.header.msg_type') WHEN '0003' THEN json_extract_string(m, '$.body.actual_timestamp')
                                             ELSE json_extract_string(m, '$.body.canx_timestamp') END AS BIGINT))) AS seen_at,
           json_extract_string(m, '$.body.loc_stanox') AS loc_stanox, json_extract_string(m, '$.body.next_report_stanox') AS next_report_stanox,
           TRY_CAST(json_extract_string(m, '$.body.next_report_run_time') AS INTEGER) AS run_minutes, rowtime, "partition", "offset", pos
    FROM msgs WHERE json_extract_string(m, '$.header.msg_type') IN ('0002', '0003')
), signs AS (SELECT * FROM s WHERE train_id <> '' AND seen_at IS NOT NULL
), reports AS (
    SELECT *, seen_at + to_minutes(run_minutes) AS expected_at
    FROM (SELECT *, row_number() OVER (PARTITION BY train_id, seen_at ORDER BY rowtime DESC, "partition" DESC, "offset" DESC, pos DESC) AS rn
          FROM signs WHERE is_report)
    WHERE rn = 1 AND run_minutes > 0
)
SELECT r.train_id, r.seen_at AS last_report_at, r.loc_stanox, r.next_report_stanox, r.expected_at, n.seen_at AS resumed_at
FROM reports r ASOF LEFT JOIN (SELECT DISTINCT train_id, seen_at FROM signs) n ON r.train_id = n.train_id AND r.seen_at < n.seen_at
WHERE (n.seen_at IS NULL OR n.seen_at > r.expected_at) AND r.expected_at < (SELECT max(rowtime) FROM movement_feed)
