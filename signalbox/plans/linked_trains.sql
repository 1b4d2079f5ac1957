-- with: day_trains
WITH RECURSIVE j AS (
    SELECT landed_at, source_file, line_no, json_extract(s, '$.JsonAssociationV1') AS r
    FROM (SELECT *, try(decode(val)) AS s FROM timetable_lines)
    WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' AND json_type(json_extract(s, '$.JsonAssociationV1')) = 'OBJECT'
), f AS (
    SELECT landed_at, source_file, line_no, r ->> '$.main_train_uid' AS main, r ->> '$.assoc_train_uid' AS other, r ->> '$.location' AS place,
           r ->> '$.assoc_start_date' AS start_text, r ->> '$.CIF_stp_indicator' AS stp, r ->> '$.assoc_end_date' AS end_text,
           r ->> '$.assoc_days' AS runs, r ->> '$.transaction_type' AS change, r ->> '$.date_indicator' AS shift
    FROM j
), last AS (
    SELECT *, row_number() OVER (PARTITION BY main, other, place, start_text, stp ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS rn,
           CASE WHEN regexp_full_match(start_text, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(start_text AS DATE) END AS first_day,
           CASE WHEN regexp_full_match(end_text, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(end_text AS DATE) END AS last_day
    FROM f WHERE stp IN ('C', 'N', 'O', 'P')
), days AS (
    SELECT CAST(unnest(generate_series(DATE '2026-11-02', DATE '2026-11-09', INTERVAL 1 DAY)) AS DATE) AS run_date
), ranked AS (
    SELECT last.*, run_date, row_number() OVER (PARTITION BY main, other, place, run_date ORDER BY stp, first_day DESC) AS rank
    FROM last JOIN days ON run_date BETWEEN first_day AND last_day AND substr(runs, isodow(run_date), 1) = '1'
    WHERE rn = 1 AND change IS DISTINCT FROM 'Delete'
), trains AS (
    SELECT train_uid, run_date, CAST(run_date AS VARCHAR) || '/' || train_uid AS node FROM day_trains
), links AS (
    SELECT CAST(run_date AS VARCHAR) || '/' || main AS a,
           CAST(run_date + CASE shift WHEN 'S' THEN 0 WHEN 'N' THEN 1 ELSE -1 END AS VARCHAR) || '/' || other AS b
    FROM ranked WHERE rank = 1 AND stp <> 'C' AND shift IN ('S', 'N', 'P')
), known AS (
    SELECT * FROM links WHERE a IN (SELECT node FROM trains) AND b IN (SELECT node FROM trains)
), reach AS (
    SELECT node, node AS other FROM trains
    UNION
    SELECT reach.node, e.b FROM reach JOIN (SELECT a, b FROM known UNION SELECT b, a FROM known) e ON reach.other = e.a
)
SELECT train_uid, run_date, CAST(least[1:10] AS DATE) AS group_date, least[12:] AS group_uid, trains
FROM trains JOIN (SELECT node, min(other) AS least, count(*) AS trains FROM reach GROUP BY node) USING (node)
