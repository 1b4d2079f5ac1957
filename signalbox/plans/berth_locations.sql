-- with: described, msgs
WITH steps AS (
    SELECT DISTINCT area_id, to_berth AS berth, description, time FROM described
    WHERE msg_type IN ('CA', 'CC') AND time IS NOT NULL AND area_id <> '' AND to_berth <> '' AND description <> ''
), reports AS (
    SELECT DISTINCT json_extract_string(m, '$.body.train_id') AS train_id, json_extract_string(m, '$.body.loc_stanox') AS loc_stanox,
           timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.body.actual_timestamp') AS BIGINT))) AS actual
    FROM msgs WHERE json_extract_string(m, '$.header.msg_type') = '0003'
), seen AS (
    SELECT area_id, berth, loc_stanox, count(DISTINCT (train_id, CAST(timezone('UTC', actual) AS DATE))) AS sightings
    FROM steps JOIN reports ON substr(train_id, 3, 4) = description AND actual BETWEEN time - INTERVAL 60 SECOND AND time + INTERVAL 60 SECOND
    WHERE loc_stanox NOT IN ('', '00000') AND train_id <> '' GROUP BY ALL
)
SELECT area_id, berth, loc_stanox, sightings, sightings / total AS share
FROM (SELECT *, sum(sightings) OVER (PARTITION BY area_id, berth) AS total,
             row_number() OVER (PARTITION BY area_id, berth ORDER BY sightings DESC, loc_stanox) AS place FROM seen)
WHERE place = 1
