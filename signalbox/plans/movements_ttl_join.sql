-- with: last_history, mm
SELECT m."partition", m."offset", CAST(m.pos AS INTEGER) AS pos, m.rowtime, m.train_id,
       v.rowtime AS activation_rowtime, v.schedule_key
FROM mm m ASOF JOIN last_history v ON m.train_id = v.train_id AND m.rowtime >= v.rowtime
WHERE m.rowtime <= v.rowtime + INTERVAL 1 DAY
