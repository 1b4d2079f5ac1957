-- with: last_history, mm
SELECT CAST(timezone('UTC', m.rowtime) AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE m.train_id IS NULL) AS no_train_id,
       count(*) FILTER (WHERE m.train_id IS NOT NULL AND v.train_id IS NULL) AS unmatched
FROM mm m ASOF LEFT JOIN last_history v ON m.train_id = v.train_id AND m.rowtime >= v.rowtime
GROUP BY ALL
