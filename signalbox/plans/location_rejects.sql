WITH last_line AS (
    SELECT tiploc, max(line_no) AS last FROM location_rows WHERE tiploc <> '' GROUP BY tiploc
)
SELECT * FROM (
    SELECT r.line_no, r.location_id, r.tiploc, r.latitude, r.longitude,
           CASE WHEN r.tiploc IS NULL OR r.tiploc = '' THEN 'blank_tiploc'
                WHEN r.line_no < l.last THEN 'superseded'
                WHEN TRY_CAST(r.latitude AS DOUBLE) IS NULL OR TRY_CAST(r.longitude AS DOUBLE) IS NULL
                    THEN 'bad_coordinates' END AS reason
    FROM location_rows r LEFT JOIN last_line l ON r.tiploc = l.tiploc)
WHERE reason IS NOT NULL
