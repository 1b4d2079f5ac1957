-- with: movements
SELECT * EXCLUDE (ev_rowtime, ev_partition, ev_offset, ev_pos) FROM movements
