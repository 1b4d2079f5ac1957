-- with: last_history, located, matched_stops, msgs
WITH runs AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY train_id, run_date ORDER BY rowtime DESC, "partition" DESC, "offset" DESC, pos DESC) AS rn
                   FROM matched_stops WHERE train_id <> 'No ID' AND run_date IS NOT NULL)
    WHERE rn = 1
), stops AS (
    SELECT train_id, run_date, stop_no, stops -> (stop_no - 1) AS s
    FROM runs, LATERAL (SELECT unnest(generate_series(1, CAST(json_array_length(stops) AS BIGINT))) AS stop_no)
), moves AS (
    SELECT rowtime, json_extract_string(m, '$.body.train_id') AS id, json_extract_string(m, '$.body.loc_stanox') AS place,
           json_extract_string(m, '$.body.event_type') AS kind,
           timezone('UTC', epoch_ms(TRY_CAST(json_extract_string(m, '$.body.actual_timestamp') AS BIGINT))) AS seen_at
    FROM msgs WHERE json_extract_string(m, '$.header.msg_type') = '0003'
), reports AS (
    SELECT h.train_id, h.tp_origin_timestamp AS run_date, place, min(seen_at) FILTER (kind = 'ARRIVAL') AS arrived,
           max(seen_at) FILTER (kind = 'DEPARTURE') AS departed
    FROM moves ASOF JOIN last_history h ON moves.id = h.train_id AND moves.rowtime >= h.rowtime
    WHERE place <> '00000' GROUP BY ALL
)
SELECT s.train_id, s.run_date, CAST(stop_no AS INTEGER) AS stop_no, s.s ->> '$.tiploc_code' AS tiploc_code, l.stanox,
       s.s ->> '$.public_arrival' AS public_arrival, s.s ->> '$.public_departure' AS public_departure,
       arrived AS actual_arrival, departed AS actual_departure, r.train_id IS NOT NULL AS reported
FROM stops s LEFT JOIN located l ON s.s ->> '$.tiploc_code' = l.tiploc
LEFT JOIN reports r ON s.train_id = r.train_id AND s.run_date = r.run_date AND l.stanox = r.place
