-- with: described
SELECT msg_type, time, area_id, from_berth, to_berth, description, report_time, address, data FROM described
