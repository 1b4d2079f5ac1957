-- with: versions
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY schedule_key, version_time ORDER BY line_no DESC) AS rn
               FROM versions) WHERE rn = 1
