-- Layout of each delivered archive: csv first, then steps, else unsupported.
WITH m AS (SELECT DISTINCT archive_path, member_name FROM archive_members),
a AS (
  SELECT archive_path,
    count(*) FILTER (WHERE suffix(member_name, '.csv') AND NOT contains(member_name, '__MACOSX/')) AS n_csv,
    count(*) FILTER (WHERE suffix(member_name, '.mat') AND (contains(member_name, '/data/Matlab/')
                                                           OR prefix(member_name, 'data/Matlab/'))) AS n_steps,
    count(*) AS member_count
  FROM m GROUP BY archive_path
)
SELECT archive_path, CASE WHEN n_csv > 0 THEN 'csv' WHEN n_steps > 0 THEN 'steps' ELSE 'unsupported' END AS layout,
  CASE WHEN n_csv > 0 THEN n_csv WHEN n_steps > 0 THEN n_steps ELSE 0 END AS data_members, member_count
FROM a
