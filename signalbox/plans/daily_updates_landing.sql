SELECT source_file, regexp_extract(source_file, '^cif/update/toc-update-([a-z]{3})\.json\.gz$', 1) AS weekday,
       line_no, landed_at, val
FROM timetable_lines WHERE regexp_matches(source_file, '^cif/update/toc-update-([a-z]{3})\.json\.gz$')
