-- Alerts at the 0.8 quantile (linear interpolation) of the normalized rule scores.
WITH c AS (SELECT DISTINCT * FROM cycle_stats),
r AS (SELECT asset_id, cycle_id, temperature_max_c + current_abs_max_a AS raw_score FROM c),
lim AS (SELECT min(raw_score) AS lo, max(raw_score) AS hi FROM r),
s AS (
  SELECT asset_id, cycle_id,
    CASE WHEN raw_score IS NULL THEN NULL WHEN abs(hi - lo) <= 1e-8 + 1e-5 * abs(lo) THEN 0.0
         ELSE (raw_score - lo) / (hi - lo) END AS anomaly_score
  FROM r, lim
),
t AS (SELECT quantile_cont(anomaly_score, 0.8) AS threshold FROM s)
SELECT asset_id, cycle_id, anomaly_score, threshold, coalesce(anomaly_score >= threshold, false) AS predicted_alert,
  CASE WHEN coalesce(anomaly_score >= threshold, false) THEN 'inspect soon' ELSE 'monitor' END AS status
FROM s, t
