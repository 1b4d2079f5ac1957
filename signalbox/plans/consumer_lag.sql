WITH logs AS (
    SELECT 'movement_feed' AS topic, "partition", min("offset") AS low, max("offset") + 1 AS high
    FROM movement_feed GROUP BY "partition"
    UNION ALL
    SELECT 'signal_feed' AS topic, "partition", min("offset") AS low, max("offset") + 1 AS high
    FROM signal_feed GROUP BY "partition"
)
SELECT c.consumer_group, c.topic, c."partition", c.committed,
       CASE WHEN l.high IS NULL THEN NULL WHEN c.committed >= 0 THEN l.high - c.committed ELSE l.high - l.low END AS lag
FROM consumer_offsets c LEFT JOIN logs l ON c.topic = l.topic AND c."partition" = l."partition"
