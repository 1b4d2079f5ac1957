WITH j AS (
    SELECT landed_at, source_file, line_no, json_extract(s, '$.JsonScheduleV1') AS r
    FROM (SELECT *, try(decode(val)) AS s FROM timetable_lines)
    WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' AND json_type(json_extract(s, '$.JsonScheduleV1')) = 'OBJECT'
), f AS (
    SELECT landed_at, source_file, line_no, r ->> '$.CIF_train_uid' AS train_uid, r ->> '$.schedule_start_date' AS start_text,
           r ->> '$.CIF_stp_indicator' AS stp, r ->> '$.schedule_end_date' AS end_text, r ->> '$.schedule_days_runs' AS runs,
           r ->> '$.transaction_type' AS change, json_extract(r, '$.schedule_segment.schedule_location') AS stops
    FROM j
), last AS (
    SELECT *, row_number() OVER (PARTITION BY train_uid, start_text, stp ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn,
           CASE WHEN regexp_full_match(start_text, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(start_text AS DATE) END AS first_day,
           CASE WHEN regexp_full_match(end_text, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(end_text AS DATE) END AS last_day
    FROM f WHERE train_uid IS NOT NULL AND stp IN ('C', 'N', 'O', 'P')
), days AS (
    SELECT CAST(unnest(generate_series(DATE '2026-11-02', DATE '2026-11-09', INTERVAL 1 DAY)) AS DATE) AS run_date
), ranked AS (
    SELECT last.*, run_date, row_number() OVER (PARTITION BY train_uid, run_date ORDER BY stp, first_day DESC) AS place
    FROM last JOIN days ON run_date BETWEEN first_day AND last_day AND substr(runs, isodow(run_date), 1) = '1'
    WHERE rn = 1 AND change IS DISTINCT FROM 'Delete'
)
SELECT train_uid, run_date, stp, stops FROM ranked WHERE place = 1 AND stp <> 'C'
