-- Data members of each archive in byte order of their names, all of them (no cap).
WITH m AS (SELECT DISTINCT archive_path, member_name, member_size FROM archive_members),
d AS (
  SELECT * FROM m
  WHERE (suffix(member_name, '.csv') AND NOT contains(member_name, '__MACOSX/'))
     OR (suffix(member_name, '.mat') AND (contains(member_name, '/data/Matlab/') OR prefix(member_name, 'data/Matlab/')))
)
SELECT archive_path, member_name, member_size,
  CAST(row_number() OVER (PARTITION BY archive_path ORDER BY CAST(member_name AS BLOB)) AS INT) AS member_rank
FROM d
