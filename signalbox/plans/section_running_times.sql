-- with: msgs
WITH r AS (
    SELECT DISTINCT json_extract_string(m, '$.body.train_id') AS train_id, json_extract_string(m, '$.body.loc_stanox') AS place,
           TRY_CAST(json_extract_string(m, '$.body.actual_timestamp') AS BIGINT) AS actual,
           TRY_CAST(json_extract_string(m, '$.body.planned_timestamp') AS BIGINT) AS planned,
           json_extract_string(m, '$.body.event_type') AS kind
    FROM msgs WHERE json_extract_string(m, '$.header.msg_type') = '0003'
), pairs AS (
    SELECT place, actual, planned, lead(place) OVER w AS next_place, lead(actual) OVER w AS next_actual, lead(planned) OVER w AS next_planned
    FROM r WHERE train_id <> '' AND place <> '' AND actual IS NOT NULL AND planned IS NOT NULL
    WINDOW w AS (PARTITION BY train_id ORDER BY actual, planned, kind NULLS FIRST, place)
)
SELECT place AS from_stanox, next_place AS to_stanox, count(*) AS runs, avg((next_actual - actual) / 60000) AS mean_minutes,
       avg((next_actual - actual - next_planned + planned) / 60000) AS mean_lost_minutes
FROM pairs WHERE place <> next_place GROUP BY ALL
