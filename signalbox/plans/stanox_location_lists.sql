-- with: located
SELECT stanox, list({'tiploc': tiploc, 'description': description, 'lat_lon': lat_lon} ORDER BY line_no) AS locations,
       CAST(count(*) AS INTEGER) AS n_locations
FROM located WHERE stanox <> '00000' GROUP BY stanox
