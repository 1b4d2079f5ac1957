-- with: train_cancellations, train_reinstatements
SELECT c.train_id, c.canx_timestamp, c.canx_reason_code,
       (SELECT min(r.reinstatement_timestamp) FROM train_reinstatements r
        WHERE r.train_id = c.train_id AND r.reinstatement_timestamp >= c.canx_timestamp) AS reinstatement_timestamp
FROM train_cancellations c
WHERE c.canx_timestamp IS NOT NULL
  AND EXISTS (SELECT 1 FROM train_reinstatements r WHERE r.train_id = c.train_id AND r.reinstatement_timestamp >= c.canx_timestamp)
