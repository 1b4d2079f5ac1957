-- with: matched_stops, msgs, tocs
WITH now AS (SELECT TIMESTAMPTZ '2026-11-05 17:00:00+00' AS t
), trains AS (
    SELECT * FROM (SELECT matched_stops.*, row_number() OVER (PARTITION BY train_id ORDER BY rowtime DESC, "partition" DESC, "offset" DESC, pos DESC) AS rn
                   FROM matched_stops, now WHERE rowtime <= t)
    WHERE rn = 1 AND train_id <> 'No ID' AND run_date IS NOT NULL
), news AS (
    SELECT k.train_id, json_extract_string(m, '$.header.msg_type') AS kind, json_extract_string(m, '$.body.variation_status') AS status,
           TRY_CAST(json_extract_string(m, '$.body.timetable_variation') AS INTEGER) AS minutes,
           row_number() OVER (PARTITION BY k.train_id, json_extract_string(m, '$.header.msg_type') = '0003'
                              ORDER BY x.rowtime DESC, x."partition" DESC, x."offset" DESC, x.pos DESC) AS rn
    FROM msgs x JOIN trains k ON json_extract_string(m, '$.body.train_id') = k.train_id AND x.rowtime >= k.rowtime, now
    WHERE x.rowtime <= t AND json_extract_string(m, '$.header.msg_type') IN ('0002', '0003', '0005')
), stops AS (
    SELECT train_id, run_date, toc_id, stop_no, stops -> (stop_no - 1) AS s
    FROM trains, LATERAL (SELECT unnest(generate_series(1, CAST(json_array_length(stops) AS BIGINT))) AS stop_no)
), timed AS (
    SELECT *, CAST(left(d, 2) AS INTEGER) * 60 + CAST(right(d, 2) AS INTEGER) AS minute
    FROM (SELECT *, s ->> '$.public_departure' AS d FROM stops) WHERE regexp_full_match(d, '([01]\d|2[0-3])[0-5]\d')
), planned AS (
    SELECT *, timezone('UTC', CAST(run_date AS TIMESTAMP)) + to_minutes(
               minute + CASE WHEN minute < arg_min(minute, stop_no) OVER (PARTITION BY train_id) THEN 1440 ELSE 0 END) AS planned_departure
    FROM timed
), board AS (
    SELECT p.*, CAST(coalesce(CASE n.status WHEN 'LATE' THEN n.minutes WHEN 'EARLY' THEN -n.minutes END, 0) AS INTEGER) AS delay_minutes,
           coalesce(c.kind = '0002', false) AS cancelled
    FROM planned p LEFT JOIN news n ON p.train_id = n.train_id AND n.rn = 1 AND n.kind = '0003'
    LEFT JOIN news c ON p.train_id = c.train_id AND c.rn = 1 AND c.kind <> '0003'
)
SELECT train_id, CAST(stop_no AS INTEGER) AS stop_no, s ->> '$.tiploc_code' AS tiploc_code, planned_departure, delay_minutes,
       planned_departure + to_minutes(delay_minutes) AS expected_departure, s ->> '$.platform' AS platform,
       coalesce(company_name, 'Unknown TOC_ID') AS toc, cancelled
FROM board LEFT JOIN tocs USING (toc_id), now
WHERE planned_departure + to_minutes(delay_minutes) >= t
