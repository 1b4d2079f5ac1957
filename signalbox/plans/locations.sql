-- with: located
SELECT tiploc, name, description, location_id, crs, nlc, stanox, lat_lon, notes,
       is_off_network, timing_point_type
FROM located
