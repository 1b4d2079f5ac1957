-- with: by_stanox
SELECT stanox, description, lat_lon FROM by_stanox
