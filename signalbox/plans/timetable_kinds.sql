WITH t AS (SELECT source_file, try(decode(val)) AS s FROM timetable_lines)
SELECT source_file,
       CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN json_keys(s)[1]
            ELSE 'unreadable' END AS kind,
       count(*) AS lines
FROM t GROUP BY ALL
