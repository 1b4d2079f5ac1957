-- with: msgs
SELECT msgs.*, json_extract_string(m, '$.body.train_id') AS ev_train_id, json_extract_string(m, '$.body.loc_stanox') AS ev_loc_stanox
FROM msgs WHERE json_extract_string(m, '$.header.msg_type') IN ('0002', '0003', '0005')
