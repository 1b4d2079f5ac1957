-- with: versions
SELECT * FROM versions
