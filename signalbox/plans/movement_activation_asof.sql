-- with: last_history, mm
SELECT m."partition", m."offset", CAST(m.pos AS INTEGER) AS pos, m.rowtime, m.train_id,
       v.rowtime AS activation_rowtime, v.schedule_key, v.train_id IS NOT NULL AS matched
FROM mm m ASOF LEFT JOIN last_history v ON m.train_id = v.train_id AND m.rowtime >= v.rowtime
