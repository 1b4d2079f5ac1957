-- with: by_stanox, ev, last_history
SELECT e.m, e.rowtime AS ev_rowtime, e."partition" AS ev_partition, e."offset" AS ev_offset, e.pos AS ev_pos,
       pl.description AS place_description, pl.lat_lon AS place_lat_lon, h.*
FROM ev e
ASOF JOIN last_history h ON e.ev_train_id = h.train_id AND e.rowtime >= h.rowtime
LEFT JOIN by_stanox pl ON e.ev_loc_stanox = pl.stanox
