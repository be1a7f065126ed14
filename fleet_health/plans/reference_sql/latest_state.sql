-- Each asset's saved state at its last cycle.
SELECT asset_id, max(cycle_id) AS latest_cycle, arg_max_null(health_index_pct, cycle_id) AS latest_health_index,
  arg_max_null(anomaly_score, cycle_id) AS latest_anomaly_score,
  arg_max_null(predicted_rul_cycles, cycle_id) AS latest_predicted_rul_cycles, arg_max_null(status, cycle_id) AS latest_status
FROM fleet_timeline GROUP BY asset_id
