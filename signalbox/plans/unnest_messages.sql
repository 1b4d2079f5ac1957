-- with: msgs
SELECT "partition", "offset", rowtime, CAST(pos AS INTEGER) AS pos,
       json_extract_string(m, '$.header.msg_type') AS msg_type, json_extract_string(m, '$.body.train_id') AS train_id
FROM msgs
