-- Cycle numbering of every raw CSV file by first appearance of its start time.
WITH p AS (
  SELECT source_file, CAST(try_strptime(start_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS cycle_start_time,
    CASE WHEN isnan(TRY_CAST(trim(time) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(time) AS DOUBLE) END AS t
  FROM telemetry_rows
),
s AS (SELECT source_file, cycle_start_time, min(t) AS first_time, count(*) AS rows FROM p GROUP BY 1, 2)
SELECT source_file, cycle_start_time,
  CAST(CASE WHEN cycle_start_time IS NULL THEN 0 ELSE row_number() OVER (
    PARTITION BY source_file, cycle_start_time IS NULL ORDER BY first_time NULLS LAST, cycle_start_time) END AS BIGINT)
    AS cycle_id, first_time, rows
FROM s
