SELECT landed_at, line_no, try(decode(val)) AS s
FROM timetable_lines WHERE source_file = 'cif/full/toc-full.json.gz'
