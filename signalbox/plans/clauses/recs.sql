-- with: tl
SELECT landed_at, line_no, s, json_extract(s, '$.JsonScheduleV1.schedule_segment.schedule_location') AS stops
FROM tl
WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
  AND json_type(json_extract(s, '$.JsonScheduleV1')) = 'OBJECT'
  AND json_extract_string(s, '$.JsonScheduleV1.CIF_stp_indicator') IS NOT NULL AND json_extract_string(s, '$.JsonScheduleV1.CIF_stp_indicator') <> 'C'
