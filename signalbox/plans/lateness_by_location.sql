-- with: train_movements
SELECT loc_stanox, any_value(mvt_description) AS mvt_description, count(*) AS movements,
       count(*) FILTER (WHERE late_ind = 1) AS late,
       avg(CASE WHEN variation_status = 'LATE' THEN TRY_CAST(timetable_variation AS INTEGER) END) AS mean_late_minutes
FROM train_movements GROUP BY loc_stanox
