-- with: act, last_versions, recs
SELECT a.train_id, a.tp_origin_timestamp AS run_date, a.toc_id, a.rowtime, a."partition", a."offset", a.pos, s.stops
FROM act a
ASOF JOIN last_versions v ON a.schedule_key = v.schedule_key AND a.rowtime >= v.version_time
JOIN (SELECT landed_at, line_no, any_value(stops) AS stops FROM recs GROUP BY ALL) s
  ON s.landed_at = v.version_time AND s.line_no = v.line_no
