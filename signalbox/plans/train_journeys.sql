-- with: train_movements
SELECT train_id, schedule_key, count(*) AS movements, min(actual_timestamp) AS first_actual,
       max(actual_timestamp) AS last_actual, coalesce(bool_or(train_terminated = 'true'), false) AS terminated,
       max(CASE WHEN variation_status = 'LATE' THEN TRY_CAST(timetable_variation AS INTEGER) END) AS max_late_minutes
FROM train_movements GROUP BY train_id, schedule_key
