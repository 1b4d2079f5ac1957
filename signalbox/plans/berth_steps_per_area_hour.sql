-- with: described
SELECT area_id, timezone('UTC', time_bucket(INTERVAL 1 HOUR, timezone('UTC', time))) AS hour_start, count(*) AS steps,
       count(DISTINCT description) AS descriptions
FROM described WHERE msg_type = 'CA' AND time IS NOT NULL AND area_id IS NOT NULL
GROUP BY ALL
