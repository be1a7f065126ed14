-- Expanding median and MAD of each monitored metric over each asset's strictly earlier cycles.
WITH c AS (SELECT DISTINCT * FROM cycle_stats),
long AS (
  SELECT asset_id, cycle_id, 'voltage_min_v' AS metric, voltage_min_v AS x FROM c
  UNION ALL SELECT asset_id, cycle_id, 'voltage_max_v', voltage_max_v FROM c
  UNION ALL SELECT asset_id, cycle_id, 'temperature_max_c', temperature_max_c FROM c
  UNION ALL SELECT asset_id, cycle_id, 'current_abs_max_a', current_abs_max_a FROM c
),
h AS (
  SELECT asset_id, cycle_id, metric,
    list_filter(list(x) OVER (PARTITION BY asset_id, metric ORDER BY cycle_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), lambda v: v IS NOT NULL) AS hist
  FROM long
),
b AS (SELECT *, CASE WHEN len(hist) >= 4 THEN list_median(hist) END AS baseline FROM h)
SELECT asset_id, cycle_id, metric, CAST(coalesce(len(hist), 0) AS BIGINT) AS history, baseline,
  CASE WHEN len(hist) >= 4 THEN list_median(list_transform(hist, lambda v: abs(v - baseline))) END AS mad
FROM b
