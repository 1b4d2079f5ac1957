-- with: msgs
SELECT "partition", "offset", pos, rowtime, json_extract_string(m, '$.body.train_id') AS train_id
FROM msgs WHERE json_extract_string(m, '$.header.msg_type') = '0003'
