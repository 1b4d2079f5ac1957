-- with: train_movements
SELECT actual_timestamp, event_type, mvt_description, platform, variation_status, toc FROM train_movements
