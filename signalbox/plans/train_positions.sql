-- with: movements
SELECT train_id, actual_timestamp, event_type, loc_stanox, mvt_description, platform, variation, toc
FROM (SELECT *, row_number() OVER (PARTITION BY train_id ORDER BY actual_timestamp DESC, ev_rowtime DESC,
                                   ev_partition DESC, ev_offset DESC, ev_pos DESC) AS rn
      FROM movements WHERE actual_timestamp IS NOT NULL)
WHERE rn = 1
