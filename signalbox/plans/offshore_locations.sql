-- with: located
SELECT tiploc, CASE WHEN name = '' THEN '*' ELSE name END AS name, description, location_id, stanox, crs, nlc,
       is_off_network, lat_lon.lat AS lat, lat_lon.lon AS lon
FROM located
WHERE lat_lon.lat IS NOT NULL AND lat_lon.lon IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM land_cells c WHERE c.lat_cell = floor(lat_lon.lat * 10)
                                               AND c.lon_cell = floor(lat_lon.lon * 10))
