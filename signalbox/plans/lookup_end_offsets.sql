SELECT "partition", max("offset") + 1 AS end_offset FROM movement_feed GROUP BY "partition"
