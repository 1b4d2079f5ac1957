-- with: tl
WITH recs AS (
    SELECT * FROM tl
    WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
      AND json_type(json_extract(s, '$.TiplocV1')) = 'OBJECT'
),
rows AS (
    SELECT coalesce(json_extract_string(s, '$.TiplocV1.tiploc_code'), 'No TIPLOC Code') AS tiploc_code,
           json_extract_string(s, '$.TiplocV1.naloc') AS nalco,
           json_extract_string(s, '$.TiplocV1.stanox') AS stanox,
           json_extract_string(s, '$.TiplocV1.crs_code') AS crs_code,
           json_extract_string(s, '$.TiplocV1.description') AS description,
           json_extract_string(s, '$.TiplocV1.tps_description') AS tps_description,
           landed_at, line_no
    FROM recs
)
SELECT tiploc_code, nalco, stanox, crs_code, description, tps_description
FROM (SELECT *, row_number() OVER (PARTITION BY tiploc_code ORDER BY landed_at DESC, line_no DESC) AS rn FROM rows)
WHERE rn = 1
