WITH env AS (
    SELECT "partition", "offset", rowtime, text,
           CASE WHEN json_valid(text) AND left(ltrim(text), 1) = '[' THEN json_extract(text, '$[*]') END AS arr
    FROM movement_feed
)
SELECT "partition", "offset", rowtime, CAST(NULL AS INTEGER) AS pos,
       CASE WHEN text IS NULL THEN 'null_text' WHEN arr IS NULL THEN 'not_array' ELSE 'empty' END AS reason
FROM env WHERE text IS NULL OR arr IS NULL OR len(arr) = 0
UNION ALL
SELECT "partition", "offset", rowtime, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(arr[pos]) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN json_extract_string(arr[pos], '$.header.msg_type') IS NULL THEN 'no_type'
            ELSE 'other_type' END AS reason
FROM env, LATERAL (SELECT unnest(generate_series(1, len(env.arr))) AS pos)
WHERE json_type(arr[pos]) IS DISTINCT FROM 'OBJECT'
   OR json_extract_string(arr[pos], '$.header.msg_type') IS NULL
   OR json_extract_string(arr[pos], '$.header.msg_type') NOT IN ('0001', '0002', '0003', '0005')
