-- Health as a percentage of the median of the asset's first ten valid capacities.
WITH c AS (SELECT DISTINCT * FROM cycle_stats),
p AS (SELECT asset_id, cycle_id, coalesce(discharge_capacity_proxy_ah, throughput_ah) AS cap FROM c),
k AS (
  SELECT *, (cap IS NOT NULL AND cap <> 0) AS valid,
    count(CASE WHEN cap IS NOT NULL AND cap <> 0 THEN 1 END)
      OVER (PARTITION BY asset_id ORDER BY cycle_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vk
  FROM p
),
b AS (SELECT *, median(CASE WHEN valid AND vk <= 10 THEN cap END) OVER (PARTITION BY asset_id) AS base FROM k)
SELECT asset_id, cycle_id,
  CASE WHEN valid AND base > 0 THEN round_even(least(greatest(100 * cap / base, 0), 100) * 100, 0) / 100 ELSE 0 END
    AS health_index_pct
FROM b
