-- with: described
WITH berth_msgs AS (
    SELECT * FROM described
    WHERE msg_type IN ('CA', 'CB', 'CC') AND time IS NOT NULL AND area_id IS NOT NULL
),
effects AS (
    SELECT area_id, from_berth AS berth, CAST(NULL AS VARCHAR) AS description, time, "partition", "offset", pos, 0 AS step
    FROM berth_msgs WHERE msg_type IN ('CA', 'CB')
    UNION ALL
    SELECT area_id, to_berth AS berth, description, time, "partition", "offset", pos, 1 AS step
    FROM berth_msgs WHERE msg_type IN ('CA', 'CC')
)
SELECT area_id, berth, description, time AS changed_at
FROM (SELECT *, row_number() OVER (PARTITION BY area_id, berth
                                   ORDER BY time DESC, "partition" DESC, "offset" DESC, pos DESC, step DESC) AS rn
      FROM effects WHERE berth IS NOT NULL)
WHERE rn = 1
