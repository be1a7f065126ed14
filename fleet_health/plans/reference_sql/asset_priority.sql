-- Inspection priority per asset from peak score, alert rate, health loss and incident rate.
WITH a AS (
  SELECT asset_id, count(*) AS cycle_count, max(cycle_id) AS latest_cycle,
    count(*) FILTER (WHERE predicted_alert) AS inspect_cycles, count(*) FILTER (WHERE actual_alert) AS observed_incidents,
    max(anomaly_score) AS max_anomaly_score, arg_max_null(health_index_pct, cycle_id) AS latest_health_index
  FROM fleet_timeline GROUP BY asset_id
)
SELECT *, 100 * (
    0.42 * least(greatest(coalesce(max_anomaly_score, 0), 0), 1)
  + 0.28 * least(greatest(coalesce(inspect_cycles / cycle_count, 0), 0), 1)
  + 0.20 * least(greatest(coalesce((100 - latest_health_index) / 100, 0), 0), 1)
  + 0.10 * least(greatest(coalesce(observed_incidents / cycle_count, 0), 0), 1)) AS priority_score
FROM a
