-- Per dataset counts of the processed tables.
WITH c AS (SELECT DISTINCT * FROM cycle_stats), i AS (SELECT DISTINCT * FROM incident_log),
ic AS (SELECT dataset_code, count(*) AS n FROM i GROUP BY 1)
SELECT c.dataset_code, count(DISTINCT c.asset_id) AS asset_count, CAST(sum(c.sample_count) AS BIGINT) AS sample_count,
  count(*) AS cycle_count, CAST(coalesce(any_value(ic.n), 0) AS BIGINT) AS incident_count
FROM c LEFT JOIN ic ON c.dataset_code = ic.dataset_code GROUP BY c.dataset_code
