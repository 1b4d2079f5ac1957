SELECT tiploc, name, description, location_id, crs, nlc,
       CASE WHEN stanox IS NULL THEN NULL ELSE lpad(stanox, 5, '0') END AS stanox,
       {'lat': TRY_CAST(latitude AS DOUBLE), 'lon': TRY_CAST(longitude AS DOUBLE)} AS lat_lon,
       notes, isOffNetwork AS is_off_network, timingPointType AS timing_point_type, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY tiploc ORDER BY line_no DESC) AS rn
      FROM location_rows WHERE tiploc <> '')
WHERE rn = 1
