SELECT "partition", "offset", rowtime,
       CASE WHEN json_valid(text) AND left(ltrim(text), 1) = '[' THEN json_extract(text, '$[*]') END AS arr
FROM movement_feed
