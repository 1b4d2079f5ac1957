-- with: train_cancellations
SELECT canx_reason_code, any_value(canx_reason) AS canx_reason, count(*) AS cancellations,
       count(DISTINCT train_id) AS trains
FROM train_cancellations GROUP BY canx_reason_code
