-- with: enriched
SELECT CASE kind WHEN '0003' THEN 'train_movements' ELSE 'train_cancellations' END AS table_name, ev_partition AS "partition",
       ev_offset AS "offset", CAST(ev_pos AS INTEGER) AS pos, ev_rowtime AS rowtime, train_id
FROM (SELECT *, json_extract_string(m, '$.header.msg_type') AS kind, json_extract_string(m, '$.body.canx_reason_code') AS reason FROM enriched)
WHERE ev_rowtime >= TIMESTAMPTZ '2026-11-06 00:00:00+00'
  AND (kind = '0003' OR kind = '0002' AND reason IN (SELECT canx_reason_code FROM reason_rows))
