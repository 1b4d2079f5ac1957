-- with: train_movements
SELECT toc, CAST(timezone('UTC', actual_timestamp) AS DATE) AS day, count(*) AS movements,
       count(*) FILTER (WHERE late_ind = 1) AS late, count(*) FILTER (WHERE late_ind = 0) AS not_late,
       count(*) FILTER (WHERE late_ind IS NULL) AS unknown,
       CASE WHEN count(*) FILTER (WHERE late_ind IN (0, 1)) > 0
            THEN count(*) FILTER (WHERE late_ind = 1) / count(*) FILTER (WHERE late_ind IN (0, 1)) END AS late_share
FROM train_movements GROUP BY ALL
