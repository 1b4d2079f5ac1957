-- with: located
SELECT stanox, arg_min(description, line_no) AS description, arg_min(lat_lon, line_no) AS lat_lon
FROM located WHERE stanox <> '00000' GROUP BY stanox
