-- with: msgs
SELECT json_extract_string(m, '$.header.msg_type') AS msg_type,
       CASE json_extract_string(m, '$.header.msg_type') WHEN '0001' THEN 'activation' WHEN '0002' THEN 'cancellation'
            WHEN '0003' THEN 'movement' WHEN '0005' THEN 'reinstatement' END AS route,
       count(*) AS messages
FROM msgs GROUP BY ALL
