-- The threshold a timeline was scored with: lowest alerted score, else the 0.8 quantile.
WITH s AS (
  SELECT min(anomaly_score) FILTER (WHERE predicted_alert) AS alerted, quantile_cont(anomaly_score, 0.8) AS q
  FROM fleet_timeline
)
SELECT round_even(coalesce(alerted, q) * 1000, 0) / 1000 AS threshold,
  CASE WHEN alerted IS NOT NULL THEN 'alerted' ELSE 'quantile' END AS source
FROM s
