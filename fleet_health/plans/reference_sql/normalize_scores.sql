-- Rule raw score (peak temperature + peak current) rescaled by the fleet's minimum and maximum.
WITH c AS (SELECT DISTINCT * FROM cycle_stats),
r AS (SELECT asset_id, cycle_id, temperature_max_c + current_abs_max_a AS raw_score FROM c),
lim AS (SELECT min(raw_score) AS lo, max(raw_score) AS hi FROM r)
SELECT asset_id, cycle_id, raw_score,
  CASE WHEN raw_score IS NULL THEN NULL
       WHEN abs(hi - lo) <= 1e-8 + 1e-5 * abs(lo) THEN 0.0
       ELSE (raw_score - lo) / (hi - lo) END AS anomaly_score
FROM r, lim
